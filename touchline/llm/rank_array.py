"""Vectorized byte-pair encoding (BPE) merges on contiguous rank arrays.

Each word is a row of token ids, with a parallel row holding the merge rank of each adjacent pair. Each step merges
the lowest-rank pair and recomputes only the two neighboring ranks. Words with the same number of tokens share one
matrix, so a step takes only a few array operations.
"""

import heapq
from collections.abc import Iterable

import numpy as np

# Scanning is quadratic in word length, so words longer than this use a heap of ranks instead.
SHORT_WORD_PARTS = 96

NO_MERGE = np.iinfo(np.int32).max

_EMPTY_SLOT = -1
# Fibonacci hashing multiplier.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class MergeTable:
    """Lookup table of BPE merges, given as (left id, right id, merged id) in ascending rank order.

    Pairs are stored in a hash table with linear probing to support vectorized lookups.
    """

    def __init__(self, merges: Iterable[tuple[int, int, int]]):
        left, right, self.merged = (
            np.array(list(merges), dtype=np.int64).reshape(-1, 3).T
        )
        self._slot_bits = (4 * len(left) + 1).bit_length()
        pairs = [_EMPTY_SLOT] * 2**self._slot_bits
        ranks = [NO_MERGE] * 2**self._slot_bits
        keys = left << 32 | right
        for rank, (pair, slot) in enumerate(
            zip(keys.tolist(), self._first_slots(keys).tolist())
        ):
            while pairs[slot] not in (_EMPTY_SLOT, pair):
                slot -= 1
            pairs[slot], ranks[slot] = pair, rank
        self._pairs = np.array(pairs)
        self._ranks = np.array(ranks, dtype=np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or ``NO_MERGE`` if the pair is not in the table."""
        pairs = np.ravel(np.asarray(left, dtype=np.int64) << 32 | right)
        slots = self._first_slots(pairs)
        pending = np.arange(len(pairs))
        while len(pending):
            probed_pairs = self._pairs.take(slots.take(pending))
            pending = pending[
                (probed_pairs != pairs.take(pending)) & (probed_pairs != _EMPTY_SLOT)
            ]
            slots[pending] -= 1
        return self._ranks.take(slots).reshape(np.shape(left))

    def _first_slots(self, pairs: np.ndarray) -> np.ndarray:
        return (
            pairs.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - self._slot_bits)
        ).view(np.int64)


def merge_words(
    symbols: np.ndarray, lengths: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Apply all BPE merges to each word in the flat ``symbols`` array. Return token ids and per-word token counts.

    The lowest-rank pair is merged first, with ties broken from left to right.
    """
    starts = np.cumsum(lengths) - lengths
    # A fully merged word's tokens overwrite the start of its own slice.
    tokens = symbols.astype(np.int32)
    counts = lengths.copy()

    max_width = int(lengths[lengths <= SHORT_WORD_PARTS].max(initial=1))
    active_words = np.empty(0, dtype=np.int64)
    parts = np.empty((0, max_width), dtype=np.int32)
    ranks = np.empty((0, max_width - 1), dtype=np.int32)
    for width in range(max_width, 0, -1):
        # Batch words of this initial length with longer words already merged down to it.
        new_words = np.flatnonzero(lengths == width)
        new_parts = tokens[starts[new_words, None] + np.arange(width)]
        active_words = np.append(active_words, new_words)
        parts = np.vstack([parts, new_parts])
        ranks = np.vstack([ranks, table.ranks(new_parts[:, :-1], new_parts[:, 1:])])

        done = ranks.min(axis=1, initial=NO_MERGE) == NO_MERGE
        tokens[starts[active_words[done], None] + np.arange(width)] = parts[done]
        counts[active_words[done]] = width
        if width > 1:
            active_words = active_words[~done]
            parts, ranks = _merge_lowest_rank_pair(parts[~done], ranks[~done], table)

    for word_idx in np.flatnonzero(lengths > SHORT_WORD_PARTS):
        start = starts[word_idx]
        merged = _merge_long_word(tokens[start : start + lengths[word_idx]], table)
        tokens[start : start + len(merged)], counts[word_idx] = merged, len(merged)
    return tokens[np.arange(len(tokens)) < np.repeat(starts + counts, lengths)], counts


def _merge_lowest_rank_pair(
    parts: np.ndarray, ranks: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    n_words, width = parts.shape
    rows = np.arange(n_words)
    merge_pos = ranks.argmin(axis=1)
    parts[rows, merge_pos] = table.merged[ranks[rows, merge_pos]]
    parts = parts[np.arange(width) != merge_pos[:, None] + 1].reshape(
        n_words, width - 1
    )
    ranks = ranks[np.arange(width - 1) != merge_pos[:, None]].reshape(
        n_words, width - 2
    )
    for neighbor in (merge_pos - 1, merge_pos):
        in_bounds = (neighbor >= 0) & (neighbor < width - 2)
        row = rows[in_bounds]
        boundary = neighbor[in_bounds]
        ranks[row, boundary] = table.ranks(
            parts[row, boundary], parts[row, boundary + 1]
        )
    return parts, ranks


def _merge_long_word(symbols: np.ndarray, table: MergeTable) -> list[int]:
    """Merge one word in O(n log n) with a heap and linked list. ``ranks[i]`` is the rank of the pair starting at i."""
    size, parts = len(symbols), symbols.tolist()
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))
    ranks = [*table.ranks(symbols[:-1], symbols[1:]).tolist(), NO_MERGE]
    heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank != NO_MERGE]
    heapq.heapify(heap)
    rank_cache = {}
    while heap:
        rank, pos = heapq.heappop(heap)
        if ranks[pos] != rank:
            continue
        removed_pos = next_pos[pos]
        parts[pos], parts[removed_pos] = int(table.merged[rank]), None
        ranks[pos] = ranks[removed_pos] = NO_MERGE
        next_pos[pos] = next_pos[removed_pos]
        prev_pos[next_pos[pos]] = pos
        for left in (prev_pos[pos], pos):
            if left >= 0 and next_pos[left] < size:
                pair = parts[left], parts[next_pos[left]]
                if pair not in rank_cache:
                    rank_cache[pair] = int(table.ranks(*pair))
                ranks[left] = rank_cache[pair]
                if ranks[left] != NO_MERGE:
                    heapq.heappush(heap, (ranks[left], left))
    return [part for part in parts if part is not None]
