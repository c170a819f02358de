"""Streaming Viterbi segmentation of a text into the pieces of a SentencePiece vocabulary.

Characters are processed one at a time. Each boundary stores a backpointer to the last piece of its
best path. A boundary stays active while the text after it is a prefix of some piece, so for at most
the maximum piece length. Once the paths to all active boundaries converge on one boundary, later
characters cannot change anything before it, so those pieces are emitted and leave the buffer.

For a unigram model, the best path has the highest total score. For a BPE model, it is the unique
path in which every adjacent pair of pieces, re-encoded in isolation, yields the same two pieces.
This is equivalent to running BPE on the whole text (Berglund and van der Merwe, "Formalizing BPE
tokenization", 2023).
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from math import inf

# A segmenter clears its transition cache at this size, which limits it to roughly 100 MB.
MAX_REMEMBERED_STEPS = 400_000
# In a unigram model, an unknown character scores this much lower than the rarest piece.
UNKNOWN_PENALTY = 10.0

TokenIds = tuple[int, ...]


@dataclass(slots=True)
class _Window:
    """Segmenter state for the uncommitted text. Later transitions need no earlier context."""

    text: str
    # For each boundary, the backpointer to the previous boundary and the best path's score.
    back: tuple[int, ...]
    scores: tuple[float, ...]
    # Cached transitions: character -> (committed token ids, next window).
    steps: dict[str, tuple[TokenIds, "_Window"]] = field(default_factory=dict)
    last_ids: TokenIds | None = None


class Segmenter:
    """Streaming tokenizer. Transitions are cached, so most characters cost a single lookup."""

    def __init__(
        self,
        ids: Mapping[str, int],
        scores: Mapping[str, float],
        byte_ids: Sequence[int],
        use_bpe: bool,
    ):
        self._ids = ids
        self._scores = scores
        self._byte_ids = byte_ids
        self._unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._longest = max(map(len, ids), default=1)
        self._beginnings = {
            piece[:length] for piece in ids for length in range(1, len(piece))
        }
        self._best_arc = self._merged_arc if use_bpe else self._likeliest_arc
        self._stay_apart = lru_cache(MAX_REMEMBERED_STEPS // 4)(
            self._merge_to_themselves
        )
        self._start = _Window("", (0,), (0.0,))
        self._windows_with_steps: list[_Window] = []

    def encode(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield each token id as soon as later input can no longer change it."""
        window = self._start
        for character in characters:
            committed, window = window.steps.get(character) or self._step(
                window, character
            )
            if committed:
                yield from committed
        if window.last_ids is None:
            window.last_ids = self._path_ids(window, len(window.text))
        yield from window.last_ids

    def _step(self, prev_window: _Window, character: str) -> tuple[TokenIds, _Window]:
        text = prev_window.text + character
        lookback = range(max(0, len(text) - self._longest), len(text))
        starts = [start for start in lookback[:-1] if text[start:] in self._ids] + [
            lookback[-1]
        ]
        start, score = self._best_arc(prev_window, text, starts)
        window = _Window(text, (*prev_window.back, start), (*prev_window.scores, score))

        active = {start for start in lookback if text[start:] in self._beginnings} | {
            len(text)
        }
        while len(active) > 1:
            active.remove(rightmost := max(active))
            active.add(window.back[rightmost])
        committed = ()
        if converged_at := active.pop():
            committed = self._path_ids(window, converged_at)
            window = self._start
            for pending_char in text[converged_at:]:
                new_ids, window = window.steps.get(pending_char) or self._step(
                    window, pending_char
                )
                committed += new_ids

        if len(self._windows_with_steps) >= MAX_REMEMBERED_STEPS:
            while self._windows_with_steps:
                self._windows_with_steps.pop().steps.clear()
        self._windows_with_steps.append(prev_window)
        prev_window.steps[character] = (committed, window)
        return committed, window

    def _likeliest_arc(
        self, prev_window: _Window, text: str, starts: list[int]
    ) -> tuple[int, float]:
        path_scores = {
            start: prev_window.scores[start]
            + self._scores.get(text[start:], self._unknown_score)
            for start in starts
        }
        # Prefer the shorter piece on ties; otherwise a run of one character would never converge.
        best_start = max(reversed(path_scores), key=path_scores.get)
        return best_start, path_scores[best_start]

    def _merged_arc(
        self, prev_window: _Window, text: str, starts: list[int]
    ) -> tuple[int, float]:
        for start in starts[:-1]:
            if self._stay_apart(text[prev_window.back[start] : start], text[start:]):
                return start, 0.0
        return starts[-1], 0.0

    def _merge_to_themselves(self, first: str, second: str) -> bool:
        """Return whether BPE encodes `first + second` as these pieces; `first` may be empty."""
        parts = [*first, *second]
        get_score = self._scores.get
        merge_scores = [
            get_score(left + right, -inf) for left, right in pairwise(parts)
        ]
        while merge_scores and (best_score := max(merge_scores)) > -inf:
            index = merge_scores.index(best_score)
            parts[index] += parts.pop(index + 1)
            del merge_scores[index]
            if index:
                merge_scores[index - 1] = get_score(
                    parts[index - 1] + parts[index], -inf
                )
            if index < len(merge_scores):
                merge_scores[index] = get_score(parts[index] + parts[index + 1], -inf)
        return parts == ([first, second] if first else [second])

    def _path_ids(self, window: _Window, end: int) -> TokenIds:
        ids: list[int] = []
        while end:
            piece, end = window.text[window.back[end] : end], window.back[end]
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in reversed(piece.encode()))
        return tuple(reversed(ids))
