"""Segment a character stream into vocabulary pieces using Viterbi search in bounded memory."""

from __future__ import annotations

import math
import sys
from collections import deque
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from functools import partial
from itertools import pairwise

_INVALID_SCORE = -math.inf
_TRANSITION_CACHE_SIZE = 1 << 18
_PREDECESSOR_CACHE_SIZE = 1 << 12
_CHARS_PER_COMMIT = 64

# Penalty for an out-of-vocabulary character, relative to the rarest piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0


class BoundedCache(dict):
    """Memoizes a single-argument function. The cache is cleared when it exceeds ``limit`` entries."""

    def __init__(self, function: Callable, limit: int) -> None:
        self._function, self._limit = function, limit

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= self._limit:
            self.clear()
        result = self[key] = self._function(key)
        return result


class Segmenter:
    """Finds the highest-scoring segmentation of a text into vocabulary pieces.

    For a unigram vocabulary, ``scores`` are log probabilities and their sum is maximized.
    For a BPE vocabulary (``merging``), they are merge priorities and their sum is meaningless. A
    transition then scores 0 if applying BPE to the previous and current piece reproduces that pair,
    and is invalid otherwise. The only valid path is the BPE segmentation of the whole text.
    """

    def __init__(self, scores: Mapping[str, float], *, merging: bool) -> None:
        self._longest = max(map(len, scores))
        prefixes = {piece[:end] for piece in scores for end in range(1, len(piece) + 1)}
        unknown_score = min(scores.values()) - _UNKNOWN_PENALTY

        def score_transition(piece: str, prev_piece: str) -> float:
            return (
                _merge_gain(scores, (prev_piece, piece))
                if merging
                else scores.get(piece, unknown_score)
            )

        gains = BoundedCache(
            lambda piece: BoundedCache(
                partial(score_transition, piece), _PREDECESSOR_CACHE_SIZE
            ),
            2 * len(scores),
        )
        self._steps = BoundedCache(
            partial(_compute_transition, scores, prefixes, gains),
            _TRANSITION_CACHE_SIZE,
        )
        self._unbeatable = 0.0 if merging else math.inf

    def segment(self, chars: Iterable[str]) -> Iterator[str]:
        """Yield the best path's pieces incrementally. Unknown characters pass through unchanged.

        A piece can start at most the maximum piece length back, so only that window of scores is
        kept. Once all paths into the window converge on one boundary, the pieces before it are
        final, and are yielded and discarded. Ties are broken in favour of the longer last piece.
        """
        transitions = self._steps
        score_upper_bound = self._unbeatable
        score_window = deque([0.0], maxlen=self._longest)
        # Last piece on the best path to each uncommitted boundary; its length is the backpointer.
        last_pieces = [""]
        context, commit_at = "", _CHARS_PER_COMMIT
        for char in chars:
            context, candidates = transitions[context + char]
            best_score, best_piece = _INVALID_SCORE, char
            for piece, start, gain_by_prev_piece in candidates:
                score = score_window[start] + gain_by_prev_piece[last_pieces[start]]
                if score > best_score:
                    best_score, best_piece = score, piece
                    if best_score == score_upper_bound:
                        break
            score_window.append(best_score)
            last_pieces.append(best_piece)
            if len(last_pieces) >= commit_at:
                boundary = _find_convergence_point(last_pieces, len(score_window))
                yield from _backtrack(last_pieces, boundary)
                del last_pieces[:boundary]
                # Paths do not converge in runs like "aaaa". Back off exponentially to keep time linear.
                commit_at = max(2 * len(last_pieces), _CHARS_PER_COMMIT)
        yield from _backtrack(last_pieces, len(last_pieces) - 1)


def _compute_transition(
    scores: Mapping[str, float], prefixes: set[str], gains: BoundedCache, text: str
) -> tuple[str, tuple[tuple[str, int, BoundedCache], ...]]:
    """Return the longest suffix of ``text`` that can start a piece, and the pieces ending ``text``."""
    suffixes = [sys.intern(text[start:]) for start in range(len(text))]
    pieces = (suffix for suffix in suffixes if suffix in scores or len(suffix) == 1)
    context = next((suffix for suffix in suffixes if suffix in prefixes), "")
    return context, tuple((piece, -len(piece), gains[piece]) for piece in pieces)


def _merge_gain(scores: Mapping[str, float], pair: tuple[str, str]) -> float:
    parts = list("".join(pair))
    while len(parts) > 1:
        merge_scores = [
            scores.get(left + right, _INVALID_SCORE) for left, right in pairwise(parts)
        ]
        best_idx = merge_scores.index(max(merge_scores))
        if merge_scores[best_idx] == _INVALID_SCORE:
            break
        parts[best_idx : best_idx + 2] = [parts[best_idx] + parts[best_idx + 1]]
    return 0.0 if parts == [piece for piece in pair if piece] else _INVALID_SCORE


def _find_convergence_point(last_pieces: list[str], n_survivors: int) -> int:
    """Return the latest boundary shared by the paths to the last ``n_survivors`` boundaries."""
    heads = set(range(len(last_pieces) - n_survivors, len(last_pieces)))
    while len(heads) > 1:
        latest = max(heads)
        heads.remove(latest)
        heads.add(latest - len(last_pieces[latest]))
    return heads.pop()


def _backtrack(last_pieces: list[str], boundary: int) -> list[str]:
    path = []
    while boundary:
        path.append(last_pieces[boundary])
        boundary -= len(last_pieces[boundary])
    return path[::-1]
