"""A bidirectional LSTM with a linear-chain CRF on top (Huang, Xu and Yu, 2015), in numpy.

Arrays have time as the first axis and batch as the last. Each step of the recurrence is then a few
vectorised operations over both directions and all sequences at once.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_GRADIENT_NORM = 5.0


class LstmCrf(NamedTuple):
    """The network weights, or their gradients. Tag 0 is the background (non-entity) tag."""

    embedding: np.ndarray
    cells: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls,
        n_symbols: int,
        n_tags: int,
        embedding_dim: int,
        hidden: int,
        rng: np.random.Generator,
    ) -> LstmCrf:
        """Initialise random weights, biased towards the background tag."""
        weights = (
            rng.normal(0, 0.5, (embedding_dim, n_symbols)),
            rng.normal(0, 0.2, (2, 4 * hidden, embedding_dim + hidden + 1)),
            rng.normal(0, 0.2, (2, n_tags, hidden)),
            np.where(np.arange(n_tags)[:, None] == 0, 2.0, 0.0),
            np.zeros((n_tags, n_tags)),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def emissions(
        self, symbols: np.ndarray, activations: list | None = None
    ) -> np.ndarray:
        """Return emission scores with shape (time, tag, batch).

        If ``activations`` is given, the values needed for back-propagation are appended to it.
        """
        (seq_len, batch_size), embedding_dim, hidden = (
            symbols.shape,
            len(self.embedding),
            self.output.shape[2],
        )
        embedded = self.embedding.take(symbols, axis=1)
        # Each step's input is the symbol embedding, the previous hidden state and a 1 for the bias.
        inputs = np.zeros((2, embedding_dim + hidden + 1, batch_size), self.cells.dtype)
        inputs[:, -1] = 1
        state = inputs[:, embedding_dim:-1]
        cell = np.zeros_like(state)
        scores = np.broadcast_to(
            self.bias, (seq_len, len(self.bias), batch_size)
        ).copy()
        for step in range(seq_len):
            inputs[0, :embedding_dim], inputs[1, :embedding_dim] = (
                embedded[:, step],
                embedded[:, ~step],
            )
            gates = self.cells @ inputs
            # One tanh covers the candidate and all three gates, since (1 + tanh) / 2 is a sigmoid.
            np.tanh(gates, out=gates)
            gates[:, hidden:] += 1
            gates[:, hidden:] *= 0.5
            candidate, in_gate, forget_gate, out_gate = gates.reshape(
                2, 4, hidden, batch_size
            ).swapaxes(0, 1)
            prev_cell = cell
            cell = forget_gate * cell + in_gate * candidate
            cell_tanh = np.tanh(cell)
            if activations is not None:
                activations.append(
                    (
                        inputs.copy(),
                        candidate,
                        in_gate,
                        forget_gate,
                        out_gate,
                        prev_cell,
                        cell_tanh,
                    )
                )
            np.multiply(out_gate, cell_tanh, out=state)
            forward_scores, backward_scores = self.output @ state
            scores[step] += forward_scores
            scores[~step] += backward_scores
        return scores

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tag path for each sequence."""
        scores = self.emissions(symbols)
        # Skip Viterbi where no tag can outscore the background even with its best incoming and
        # outgoing transitions: the all-background path is then optimal.
        relative_transitions = self.transitions - self.transitions[0, 0]
        max_transition_gain = relative_transitions.max(axis=0) + np.maximum(
            relative_transitions[:, 0], 0
        )
        max_gains = (scores[:, 1:] - scores[:, :1]).max(axis=0) + max_transition_gain[
            1:, None
        ]
        needs_viterbi = (max_gains >= 0).any(axis=0)
        tags = np.zeros(symbols.shape, np.uint8)
        if needs_viterbi.any():
            tags[:, needs_viterbi] = viterbi_decode(
                scores[:, :, needs_viterbi], self.transitions
            )
        return tags

    def gradient(self, symbols: np.ndarray, tags: np.ndarray) -> LstmCrf:
        """Compute the negative log-likelihood gradient by back-propagation through time."""
        activations: list = []
        scores = self.emissions(symbols, activations)
        d_scores, d_transitions = _crf_gradient(scores, self.transitions, tags)
        embedding_dim = len(self.embedding)
        d_embedded = np.zeros((embedding_dim, *symbols.shape))
        d_cell_weights = np.zeros_like(self.cells)
        d_output = np.zeros_like(self.output)
        d_state = d_cell = 0
        for step in reversed(range(len(symbols))):
            inputs, candidate, in_gate, forget_gate, out_gate, prev_cell, cell_tanh = (
                activations[step]
            )
            d_step_scores = d_scores[[step, ~step]]
            d_output += d_step_scores @ (out_gate * cell_tanh).mT
            d_state = d_state + self.output.mT @ d_step_scores
            d_cell = d_cell + d_state * out_gate * (1 - cell_tanh**2)
            gate_grads = (
                d_cell * in_gate * (1 - candidate**2),
                d_cell * candidate * 2 * in_gate * (1 - in_gate),
                d_cell * prev_cell * 2 * forget_gate * (1 - forget_gate),
                d_state * cell_tanh * 2 * out_gate * (1 - out_gate),
            )
            d_gates = np.concatenate(gate_grads, axis=1)
            d_cell_weights += d_gates @ inputs.mT
            d_inputs = self.cells.mT @ d_gates
            d_embedded[:, step] += d_inputs[0, :embedding_dim]
            d_embedded[:, ~step] += d_inputs[1, :embedding_dim]
            d_state = d_inputs[:, embedding_dim:-1]
            d_cell = d_cell * forget_gate
        n_symbols = self.embedding.shape[1]
        d_embedding = [
            np.bincount(symbols.ravel(), row.ravel(), n_symbols) for row in d_embedded
        ]
        d_bias = d_scores.sum(axis=(0, 2))[:, None]
        return LstmCrf(
            np.array(d_embedding), d_cell_weights, d_output, d_bias, d_transitions
        )


def viterbi_decode(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return each sequence's tag path with the highest total emission and transition score."""
    path_scores = scores.copy()
    for step in range(1, len(scores)):
        path_scores[step] += (
            path_scores[step - 1][:, None] + transitions[:, :, None]
        ).max(axis=0)
    tags = [path_scores[-1].argmax(axis=0)]
    for prev_scores in path_scores[-2::-1]:
        tags.append((prev_scores + transitions[:, tags[-1]]).argmax(axis=0))
    return np.array(tags[::-1])


def _crf_gradient(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return expected minus observed tag and transition counts, using forward-backward."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    for step in range(len(scores)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        total = forward[step].sum(axis=0)
        forward[step] /= total
        exp_scores[step] /= total
    for step in range(len(scores) - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])
    d_transitions = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].mT
    ).sum(axis=0)
    np.subtract.at(d_transitions, (tags[:-1], tags[1:]), 1)
    observed = tags[:, None] == np.arange(len(transitions))[:, None]
    return (forward * backward - observed).astype(scores.dtype), d_transitions


def train(
    network: LstmCrf,
    next_batch: Callable[[], tuple[np.ndarray, np.ndarray]],
    steps: int,
    rate: float,
) -> LstmCrf:
    """Train a copy of the network with Adam for ``steps`` batches, decaying the learning rate."""
    network = LstmCrf(*(weights.copy() for weights in network))
    first_moments, second_moments = (
        [np.zeros(weights.shape) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        symbols, tags = next_batch()
        grads = [grad / symbols.shape[1] for grad in network.gradient(symbols, tags)]
        norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        clip_factor = _MAX_GRADIENT_NORM / max(norm, _MAX_GRADIENT_NORM)
        step_size = (
            rate * min(1, 2 * (steps + 1 - step) / steps) * (1 - 0.99**step) ** 0.5
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (clip_factor * grad - first_moment)
            second_moment += 0.01 * ((clip_factor * grad) ** 2 - second_moment)
            weights -= (
                step_size
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment) + 1e-8)
            )
    return network
