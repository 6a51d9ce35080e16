"""Vectorized byte-pair encoding (BPE) merges, driven by an index of pair positions."""

from __future__ import annotations

import heapq
from itertools import pairwise

import numpy as np

from candlelake.llm.arrays import RaggedArray

NO_SYMBOL = -1
POSITION_BATCH_SIZE = 2**18


class MergeRules:
    """BPE rules ``(left, right, merged)`` over token ids. A rule's list index is its rank."""

    def __init__(self, rules: list[tuple[int, int, int]]) -> None:
        rank_by_token = {merged: rank for rank, (_, _, merged) in enumerate(rules)}
        for rank, (left, right, _) in enumerate(rules):
            if max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) >= rank:
                raise ValueError(f"Merge {rank} uses a token that a later merge makes")
        self.rules = np.array(rules, np.int64).reshape(-1, 3)
        pairs = self._pack(self.rules[:, 0], self.rules[:, 1])
        self._ranks = np.argsort(pairs).astype(np.min_scalar_type(len(rules)))
        self._pairs = np.append(pairs[self._ranks], np.iinfo(np.int64).max)

    @staticmethod
    def _pack(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left << 32) | right

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the pairs that have a merge rule, and the ranks of those rules."""
        pairs = self._pack(left, right)
        indices = np.searchsorted(self._pairs, pairs)
        has_rule = self._pairs[indices] == pairs
        return has_rule, self._ranks[indices[has_rule]]

    def apply(self, words: RaggedArray) -> RaggedArray:
        """Merge the symbols of each word until no rule applies."""
        index = _PairIndex(words, self)
        while index.active_ranks:
            index.merge_lowest_rank()
        symbols = index.symbols[:-1].astype(np.int32)
        return RaggedArray(symbols, words.offsets).where(symbols != NO_SYMBOL)


class _PairIndex:
    """Linked lists of each word's symbols, with an index of mergeable pair positions by rank.

    A merge only creates pairs of higher rank, so each rank is processed once, for all its positions
    together. Entries invalidated by earlier merges are skipped when their rank is processed.
    """

    def __init__(self, words: RaggedArray, merges: MergeRules) -> None:
        self.merges = merges
        # Both ends of every word link to a shared sentinel position that holds no symbol.
        sentinel = len(words.values)
        self.symbols = np.append(words.values.astype(np.int64), NO_SYMBOL)
        self.following = np.arange(1, sentinel + 2)
        self.preceding = np.arange(-1, sentinel)
        self.following[words.offsets - 1] = self.preceding[words.offsets] = sentinel
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active_ranks: list[int] = []
        for batch_start in range(0, sentinel, POSITION_BATCH_SIZE):
            self._register(
                np.arange(batch_start, min(batch_start + POSITION_BATCH_SIZE, sentinel))
            )

    def _register(self, starts: np.ndarray) -> None:
        """Index the mergeable pairs that begin at ``starts`` by rank."""
        pair = self.symbols[starts], self.symbols[self.following[starts]]
        has_rule, ranks = self.merges.find(*pair)
        if not len(ranks):
            return
        # A stable sort keeps each rank's positions in text order, which improves cache locality.
        order = np.argsort(ranks, kind="stable")
        starts = starts[has_rule][order]
        ranks = ranks[order]
        boundaries = [
            0,
            *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(),
            len(ranks),
        ]
        for rank, (begin, end) in zip(
            ranks[boundaries[:-1]].tolist(), pairwise(boundaries)
        ):
            if rank not in self.positions:
                heapq.heappush(self.active_ranks, rank)
            self.positions.setdefault(rank, []).append(starts[begin:end])

    def merge_lowest_rank(self) -> None:
        rank = heapq.heappop(self.active_ranks)
        left, right, merged = self.merges.rules[rank]
        starts = np.concatenate(self.positions.pop(rank))
        is_valid = (self.symbols[starts] == left) & (
            self.symbols[self.following[starts]] == right
        )
        starts = starts[is_valid]
        if not len(starts):
            return
        if left == right:
            starts = self._without_overlaps(np.sort(starts))
        right_positions = self.following[starts]
        self.symbols[starts], self.symbols[right_positions] = merged, NO_SYMBOL
        self.following[starts] = self.following[right_positions]
        self.preceding[self.following[starts]] = starts
        affected = np.sort(np.concatenate([self.preceding[starts], starts]))
        self._register(affected[np.append(True, affected[1:] != affected[:-1])])

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of a repeated symbol, starting with the leftmost."""
        indices = np.arange(len(starts))
        is_run_start = np.append(True, self.following[starts[:-1]] != starts[1:])
        return starts[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]
