"""Build a sequence packing plan from a histogram of chunk lengths.

Chunks of equal length are interchangeable, so a plan is a list of patterns with repeat counts. Plan size and
planning time depend on the sequence capacity, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Number of steps over which the planner reduces the fraction of exact fills it retains.
MAX_FILL_STEPS = 8


class PackingPattern(NamedTuple):
    """An ordered layout of chunk lengths shared by ``copies`` sequences."""

    lengths: tuple[int, ...]
    copies: int


class ComplementIndex:
    """Subset-sum index over combinations of one, two or three available chunks.

    The arrays are indexed directly by sum. ``singles[s]`` counts chunks of length s, while ``pairs[s]`` and
    ``triples[s]`` count ordered tuples of available lengths that sum to s. The lengths are reconstructed only after
    a successful lookup: a triple is a single length a plus a pair that sums to s - a.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.singles = np.zeros(capacity + 1, dtype=np.int64)
        self.singles[list(counts)] = list(counts.values())
        available = (self.singles > 0).astype(np.int64)
        self.pairs = np.convolve(available, available)
        self.triples = np.convolve(self.pairs, available)

    def complement(self, gap: int, selected: Counter) -> tuple[int, ...] | None:
        """Find the fewest chunks, up to three, that fill ``gap`` exactly, excluding those already ``selected``.

        Ties are broken by maximizing the shortest chunk, which saves short chunks for small gaps.
        """
        remaining = self.singles[: gap + 1].copy()
        for length, count in selected.items():
            if length <= gap:
                remaining[length] -= count
        if remaining[gap]:
            return (gap,)
        if self.pairs[gap] and (pair := _find_balanced_pair(remaining, gap, 1)):
            return pair
        if not self.triples[gap]:
            return None
        candidates = np.arange(gap // 3, 0, -1)
        for shortest in candidates[
            (remaining[candidates] > 0) & (self.pairs[gap - candidates] > 0)
        ].tolist():
            remaining[shortest] -= 1
            if pair := _find_balanced_pair(remaining, gap - shortest, shortest):
                return *pair, shortest
            remaining[shortest] += 1
        return None

    def longest_up_to(self, limit: int, selected: Counter) -> int | None:
        """Return the longest available chunk length up to ``limit``, excluding chunks already ``selected``."""
        lengths = np.flatnonzero(self.singles[: limit + 1])[::-1]
        return next(
            (
                int(length)
                for length in lengths
                if self.singles[length] > selected[length]
            ),
            None,
        )

    def consume(self, selected: Counter) -> PackingPattern:
        """Remove as many copies of the ``selected`` combination as are available and return them as a pattern."""
        copies = min(
            int(self.singles[length]) // count for length, count in selected.items()
        )
        for length, count in selected.items():
            self.singles[length] -= copies * count
            if not self.singles[length]:
                self._forget(length)
        return PackingPattern(tuple(sorted(selected.elements(), reverse=True)), copies)

    def _forget(self, length: int) -> None:
        """Subtract the pairs and triples that use an exhausted length once, twice or three times."""
        available = self.singles > 0
        self.pairs[length : length + len(available)] -= 2 * available
        self.pairs[2 * length] -= 1
        self.triples[length : length + len(self.pairs)] -= 3 * self.pairs
        self.triples[2 * length : 2 * length + len(available)] -= 3 * available
        self.triples[3 * length] -= 1


def _find_balanced_pair(
    remaining: np.ndarray, total: int, min_length: int
) -> tuple[int, int] | None:
    """Find the most balanced pair of ``remaining`` lengths that sum to ``total``, both at least ``min_length``."""
    shorter = np.arange(total // 2, min_length - 1, -1)
    feasible = shorter[
        (remaining[shorter] > (2 * shorter == total)) & (remaining[total - shorter] > 0)
    ]
    return (total - int(feasible[0]), int(feasible[0])) if len(feasible) else None


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack ``counts[length]`` chunks of each length from 1 to ``capacity``, using exact fills and then best fit.

    Exact fills can exhaust the short chunks and leave long ones poorly packed. The planner therefore tries
    progressively fewer exact fills, down to none, and returns the plan with the fewest sequences. The result is
    never worse than best-fit decreasing alone.
    """
    fills = _plan_exact_fills(counts, capacity)
    best_plan = None
    lower_bound = -(
        -sum(length * count for length, count in counts.items()) // capacity
    )
    # Exact fills of one or two chunks are always optimal, so they are dropped last.
    fill_subsets = [
        [
            fill
            for i, fill in enumerate(fills)
            if i * MAX_FILL_STEPS < step * len(fills) or len(fill.lengths) <= 2
        ]
        for step in range(MAX_FILL_STEPS, -1, -1)
    ]
    for retained_fills in (*fill_subsets, []):
        remaining = Counter(counts)
        for lengths, copies in retained_fills:
            for length in lengths:
                remaining[length] -= copies
        plan = retained_fills + best_fit_decreasing(remaining, capacity)
        best_plan = min(best_plan or plan, plan, key=sequence_count)
        if sequence_count(best_plan) == lower_bound:
            break
    return best_plan


def sequence_count(plan: list[PackingPattern]) -> int:
    """Return the total number of sequences in a plan."""
    return sum(pattern.copies for pattern in plan)


def _plan_exact_fills(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    index = ComplementIndex(counts, capacity)
    fills = []
    for length in sorted(counts, reverse=True):
        while index.singles[length] and (
            selected := _find_exact_fill(index, length, capacity)
        ):
            fills.append(index.consume(selected))
    return fills


def _find_exact_fill(
    index: ComplementIndex, first_length: int, capacity: int
) -> Counter | None:
    """Find chunks that fill a sequence exactly, starting with one of ``first_length``.

    If the remaining gap has no complement, add the longest chunk that fits and try again.
    """
    selected = Counter()
    gap = capacity
    length = first_length
    while length:
        selected[length] += 1
        gap -= length
        if not gap:
            return selected
        length = index.longest_up_to(gap, selected)
        if (
            length
            and 3 * length >= gap
            and (complement := index.complement(gap, selected))
        ):
            return selected + Counter(complement)
    return None


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack chunks from longest to shortest, assigning each to the smallest gap it fits in."""
    open_patterns: list[tuple[int, PackingPattern]] = []

    def add_pattern(gap: int, lengths: tuple[int, ...], copies: int) -> None:
        if copies:
            insort(open_patterns, (gap, PackingPattern(lengths, copies)))

    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            position = bisect_left(open_patterns, length, key=lambda entry: entry[0])
            is_new = position == len(open_patterns)
            gap, (lengths, copies) = (
                (capacity, PackingPattern((), remaining))
                if is_new
                else open_patterns.pop(position)
            )
            # Adding a chunk shrinks the gap, so the same sequence stays the best fit until it runs out of room.
            per_sequence = min(gap // length, remaining)
            n_filled = min(copies, remaining // per_sequence)
            add_pattern(
                gap - per_sequence * length,
                lengths + (length,) * per_sequence,
                n_filled,
            )
            add_pattern(gap, lengths, 0 if is_new else copies - n_filled)
            remaining -= n_filled * per_sequence
    return [pattern for _, pattern in open_patterns]
