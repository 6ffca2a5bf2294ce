"""Span tagging for texts of any length with a character-level ``LstmCrf``.

Tags follow the BIO scheme. Tag 0 is outside any span. The k-th span kind has tag 2k + 1 on its
first character and 2k + 2 on the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from boxtally.llm.batches import to_code_points, lengths_to_offsets
from boxtally.llm.lstm_crf import LstmCrf, train
from boxtally.llm.pii_patterns import Span

EXAMPLE_CHARS = 96

_WINDOW = 256
_OVERLAP = 48
_STRIDE = _WINDOW - _OVERLAP
_WINDOWS_PER_BATCH = 512
_EXAMPLES_PER_BATCH = 48

# ASCII characters map to themselves, except that whitespace maps to a space and digits map to "0".
# All other characters map to the last symbol.
_SYMBOL_TABLE = np.maximum(np.arange(128, dtype=np.uint8), ord(" "))
_SYMBOL_TABLE[ord("0") : ord("9") + 1] = ord("0")

Example = tuple[str, Sequence[Span]]


def _encode_symbols(texts: list[str]) -> np.ndarray:
    return _SYMBOL_TABLE.take(to_code_points(texts)[0], mode="clip")


@dataclass(frozen=True)
class SpanTagger:
    """A trained network, the span kinds its tags encode, and the range of valid span lengths."""

    network: LstmCrf
    kinds: tuple[str, ...]
    lengths: range

    @classmethod
    def fit(
        cls, examples: Sequence[Example], *, hidden: int, steps: int, seed: int
    ) -> SpanTagger:
        """Train on texts of up to ``EXAMPLE_CHARS`` characters. Spans may extend past the text."""
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        symbols = _encode_symbols([text.ljust(EXAMPLE_CHARS) for text, _ in examples])
        symbols = symbols.reshape(-1, EXAMPLE_CHARS)
        tags = np.zeros_like(symbols)
        for row, (_, spans) in zip(tags, examples):
            for kind, start, end in sorted(
                spans, key=lambda span: span.end - span.start
            ):
                row[max(start, 0) : end] = 2 * kinds.index(kind) + 2
                if start >= 0:
                    row[start] -= 1
        rng = np.random.default_rng(seed)

        def sample_batch() -> tuple[np.ndarray, np.ndarray]:
            indices = rng.integers(len(examples), size=_EXAMPLES_PER_BATCH)
            batch = symbols[indices].T
            targets = tags[indices].T
            # Add noise outside spans so the model learns not to tag a lone unfamiliar character.
            noise_mask = (targets == 0) & (rng.random(batch.shape) < 0.03)
            return (
                np.where(
                    noise_mask,
                    rng.choice(_SYMBOL_TABLE[ord(" ") :], batch.shape),
                    batch,
                ),
                targets,
            )

        network = LstmCrf.untrained(
            len(_SYMBOL_TABLE), 2 * len(kinds) + 1, 8, hidden, rng
        )
        if not kinds:
            return cls(network, kinds, range(0))
        # A span far shorter or longer than any labelled one is a spurious tag or a stuck state.
        lengths = [span.end - span.start for _, spans in examples for span in spans]
        valid_lengths = range(max(min(lengths) // 2, 1), 2 * max(lengths))
        return cls(train(network, sample_batch, steps, rate=0.04), kinds, valid_lengths)

    def find(self, texts: list[str]) -> list[list[Span]]:
        """Return the spans in each text, independently of the other texts in the batch.

        The full text is decoded in overlapping windows. The window paths are merged into a single
        tag sequence before spans are extracted, so no span is truncated at a window boundary.
        """
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        if not self.kinds:
            return spans_by_text
        # Pad each text so that its last window ends in spaces rather than in the next text.
        n_windows = np.array(
            [max(len(text) - _OVERLAP, 0) // _STRIDE + 1 for text in texts]
        )
        padded_lengths = (n_windows + 1) * _STRIDE
        offsets = lengths_to_offsets(padded_lengths)
        symbols = _encode_symbols(
            [text.ljust(size) for text, size in zip(texts, padded_lengths)]
        )
        text_indices = np.repeat(np.arange(len(texts)), n_windows)
        stride_indices = np.arange(len(text_indices)) + text_indices
        windows = sliding_window_view(symbols, _WINDOW)[stride_indices * _STRIDE]

        batches = np.array_split(windows, len(windows) // _WINDOWS_PER_BATCH + 1)
        paths = np.concatenate([self.network.decode(batch.T).T for batch in batches])
        tags = _merge_window_paths(paths, stride_indices)

        for kind, start, end in zip(*_tags_to_spans(tags)):
            text_idx = np.searchsorted(offsets, start, side="right") - 1
            start, end = (
                min(int(pos - offsets[text_idx]), len(texts[text_idx]))
                for pos in (start, end)
            )
            if end - start in self.lengths:
                spans_by_text[text_idx].append(Span(self.kinds[kind], start, end))
        return spans_by_text


def _merge_window_paths(paths: np.ndarray, stride_indices: np.ndarray) -> np.ndarray:
    """Merge the paths of windows starting at ``stride_indices * _STRIDE`` into one tag sequence.

    Overlapping paths are joined at the position nearest the midpoint where their tags agree, so the
    merge introduces no new transition. If they never agree, they are joined at the midpoint.
    """
    rows = np.zeros((stride_indices[-1] + 2, _STRIDE), np.uint8)
    rows[stride_indices + 1, :_OVERLAP] = paths[:, _STRIDE:]
    rows[stride_indices] = paths[:, :_STRIDE]
    overlapping = np.flatnonzero(np.diff(stride_indices) == 1) + 1
    prev_tags = paths[overlapping - 1, _STRIDE:]
    next_tags = paths[overlapping, :_OVERLAP]
    positions = np.arange(_OVERLAP)
    crossover = np.argmin(
        np.abs(positions - _OVERLAP // 2) + _OVERLAP * (prev_tags != next_tags), axis=1
    )
    rows[stride_indices[overlapping], :_OVERLAP] = np.where(
        positions < crossover[:, None], prev_tags, next_tags
    )
    return rows.ravel()


def _tags_to_spans(tags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the kind index, start and end of each span in a tag sequence."""
    positions = np.flatnonzero(tags)
    kinds, is_continuation = np.divmod(tags[positions].astype(np.int64) - 1, 2)
    is_start = (
        (is_continuation == 0)
        | (np.diff(positions, prepend=-2) > 1)
        | (np.diff(kinds, prepend=-1) != 0)
    )
    return kinds[is_start], positions[is_start], positions[np.roll(is_start, -1)] + 1
