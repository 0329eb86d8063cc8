"""Longest common subsequence (LCS) of two lists of lines, computed in linear space.

Each row of the dynamic programming (DP) table is a bit vector stored as one integer, with a zero bit wherever the
LCS length increases (Hyyrö 2004).
"""

from collections import deque
from collections.abc import Hashable, Iterator, Sequence
from functools import lru_cache

import numpy as np

# Maximum size in bits of a DP table that is fully materialized for backtracking.
TABLE_BITS = 2**25
MASK_CACHE_SIZE = 256


def lcs_mask(own: Sequence[Hashable], other: Sequence[Hashable]) -> np.ndarray:
    """Return a boolean mask over ``own`` that marks one longest common subsequence with ``other``.

    Items unique to either input and common prefixes and suffixes are handled first, which leaves little or no work
    for two pages with the same template. Subproblems too large for one table are split using Hirschberg's algorithm.
    """
    codes = {item: code for code, item in enumerate(set(own).intersection(other))}
    is_aligned = np.zeros(len(own), dtype=bool)
    if not codes:
        return is_aligned
    own_codes = np.array([codes.get(item, -1) for item in own])
    stack = [
        (
            np.flatnonzero(own_codes >= 0),
            np.array([codes[item] for item in other if item in codes]),
        )
    ]
    while stack:
        indices, other_codes = stack.pop()
        for _ in ("beginning", "end"):
            prefix_length = _common_prefix_length(own_codes[indices], other_codes)
            is_aligned[indices[:prefix_length]] = True
            indices = indices[prefix_length:][::-1]
            other_codes = other_codes[prefix_length:][::-1]
        if len(indices) == 1 or len(indices) * len(other_codes) <= TABLE_BITS:
            is_aligned[indices[_backtrack_lcs(own_codes[indices], other_codes)]] = True
        else:
            left, right = np.array_split(indices, 2)
            lengths = (
                _lcs_prefix_lengths(own_codes[left], other_codes)
                + _lcs_prefix_lengths(own_codes[right][::-1], other_codes[::-1])[::-1]
            )
            split_index = int(lengths.argmax())
            stack += [
                (left, other_codes[:split_index]),
                (right, other_codes[split_index:]),
            ]
    return is_aligned


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    size = min(len(first), len(second))
    return int(np.append(first[:size] != second[:size], True).argmax())


def _rows(first: np.ndarray, second: np.ndarray) -> Iterator[int]:
    """Yield the DP table row for each prefix of ``first``, including the empty prefix."""

    @lru_cache(MASK_CACHE_SIZE)
    def get_match_mask(item: int) -> int:
        return int.from_bytes(
            np.packbits(second == item, bitorder="little").tobytes(), "little"
        )

    row = full_mask = (1 << len(second)) - 1
    yield row
    for item in first.tolist():
        matches = row & get_match_mask(item)
        row = (row + matches | row ^ matches) & full_mask
        yield row


def _lcs_prefix_lengths(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``first`` and each prefix of ``second``."""
    (row,) = deque(_rows(first, second), maxlen=1)
    packed = np.frombuffer(row.to_bytes(len(second) // 8 + 1, "little"), np.uint8)
    return np.append(
        0, np.cumsum(np.unpackbits(packed, count=len(second), bitorder="little") == 0)
    )


def _backtrack_lcs(first: np.ndarray, second: np.ndarray) -> list[int]:
    """Return the indices in ``first`` of one longest common subsequence."""
    rows = list(_rows(first, second))
    end = len(second)
    indices = []
    for index in reversed(range(len(first))):
        end = (~rows[index + 1] & (1 << end) - 1).bit_length()
        if end and rows[index] >> end - 1 & 1:
            indices.append(index)
            end -= 1
    return indices
