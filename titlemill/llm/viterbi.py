"""Viterbi segmentation of many words in a single depth-first traversal of their trie.

The forward score of a prefix does not depend on what follows it. Iterating over sorted words
traverses their trie depth first, so the stack of forward scores is truncated to the common prefix
with the previous word, and only the remaining characters are scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from math import inf

_MAX_CACHED_PAIRS = 400_000
# Penalty for an unknown character, relative to the rarest piece of a unigram model.
_UNKNOWN_PENALTY = 10


class UnigramLattice:
    """A unigram lattice, where a path's score is the sum of its pieces' log-probabilities."""

    has_one_path = False

    def __init__(self, scores: dict[str, float]) -> None:
        self.scores = scores
        self._unknown = min(scores.values()) - _UNKNOWN_PENALTY

    def weight(self, prev_piece: str, piece: str) -> float:
        """Return the log-probability of ``piece``, which is independent of ``prev_piece``."""
        return self.scores.get(piece, self._unknown)


class MergeLattice:
    """A byte-pair encoding (BPE) lattice. Scores are merge ranks, so their sum is not meaningful.

    A piece sequence is valid if and only if BPE reproduces each adjacent pair from its concatenated
    text. Only those transitions are allowed, so each prefix has exactly one path: its BPE encoding.
    """

    has_one_path = True

    def __init__(self, scores: dict[str, float]) -> None:
        self.scores = scores
        self._weights: dict[str, float] = {}

    def _merge(self, text: str) -> list[str]:
        """Merge the best-ranked adjacent pair, leftmost on ties, until no merges remain."""
        symbols, get_rank = list(text), self.scores.get
        ranks = [get_rank(left + right, -inf) for left, right in pairwise(symbols)]
        while ranks and (best_rank := max(ranks)) > -inf:
            idx = ranks.index(best_rank)
            symbols[idx] += symbols.pop(idx + 1)
            del ranks[idx]
            if idx:
                ranks[idx - 1] = get_rank(symbols[idx - 1] + symbols[idx], -inf)
            if idx < len(ranks):
                ranks[idx] = get_rank(symbols[idx] + symbols[idx + 1], -inf)
        return symbols

    def weight(self, prev_piece: str, piece: str) -> float:
        """Return 0 if BPE allows ``piece`` to follow ``prev_piece``, otherwise ``-inf``."""
        cache_key = f"{prev_piece} {piece}"
        if (weight := self._weights.get(cache_key)) is None:
            if len(self._weights) >= _MAX_CACHED_PAIRS:
                self._weights.clear()
            is_allowed = self._merge(prev_piece + piece) == (
                [prev_piece, piece] if prev_piece else [piece]
            )
            weight = self._weights[cache_key] = 0.0 if is_allowed else -inf
        return weight


class Segmenter:
    """Splits words into subword pieces. An out-of-vocabulary character becomes its own piece."""

    def __init__(self, lattice: UnigramLattice | MergeLattice) -> None:
        self._lattice = lattice
        self._endings = {
            piece[start:] for piece in lattice.scores for start in range(len(piece))
        }

    def segment(self, sorted_words: Iterable[str]) -> Iterator[list[str]]:
        """Yield each word's best segmentation. Any order works; sorting maximises prefix reuse."""
        # One entry per trie depth: the forward score and the last piece of the best path.
        stack, prev_word = [(0.0, "")], ""
        for word in sorted_words:
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del stack[prefix_len + 1 :]
            self._descend(stack, word)
            path, end = [], len(word)
            while end:
                path.append(piece := stack[end][1])
                end -= len(piece)
            yield path[::-1]
            prev_word = word

    def _descend(self, stack: list[tuple[float, str]], word: str) -> None:
        """Extend the forward scores of a prefix to the whole word. Longer pieces win ties."""
        lattice, suffixes = self._lattice, self._endings
        pieces = lattice.scores
        weight = lattice.weight
        has_one_path = lattice.has_one_path
        for end in range(len(stack), len(word) + 1):
            min_start = end - 1
            while min_start and word[min_start - 1 : end] in suffixes:
                min_start -= 1
            best_score, best_piece = -inf, ""
            for start in range(min_start, end):
                piece = word[start:end]
                if piece in pieces or start == end - 1:
                    forward_score, prev_piece = stack[start]
                    if (
                        score := forward_score + weight(prev_piece, piece)
                    ) > best_score:
                        best_score, best_piece = score, piece
                        if has_one_path:
                            break
            stack.append((best_score, best_piece))
