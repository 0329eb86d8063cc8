"""Re-Pair (Larsson and Moffat 2000): compress many sequences into one grammar by replacing the most frequent pairs."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from heapq import heapify, heappop, heappush
from typing import NamedTuple

# Symbols below this value are terminals (input bytes); rule r defines the nonterminal FIRST_RULE_ID + r.
FIRST_RULE_ID = 256

_BORDER, _GONE = -1, -2


class Grammar(NamedTuple):
    """A Re-Pair grammar. Each rule expands to a pair of earlier symbols; ``sequences`` holds the compressed inputs."""

    rules: list[tuple[int, int]]
    sequences: list[list[int]]


def re_pair(sequences: Sequence[bytes]) -> Grammar:
    """Build a grammar in O(n log n) by replacing pairs until none occurs twice. Pairs never span two sequences."""
    linked, rules = _LinkedSequences(sequences), []
    heap = [(-len(positions), pair) for pair, positions in linked.places.items()]
    heapify(heap)
    while heap and heap[0][0] <= -2:
        neg_count, pair = heappop(heap)
        changed_pairs = [pair]
        # Counts only decrease after being pushed, so a popped count that is not stale is the maximum.
        if len(linked.places[pair]) == -neg_count:
            changed_pairs = linked.replace(pair, FIRST_RULE_ID + len(rules))
            rules.append(pair)
        for changed_pair in changed_pairs:
            heappush(heap, (-len(linked.places[changed_pair]), changed_pair))
    return Grammar(rules, linked.sequences())


class _LinkedSequences:
    """A doubly linked list of all sequences, with an index from each adjacent pair to its start positions."""

    def __init__(self, sequences: Sequence[bytes]):
        self._symbols = [
            _BORDER,
            *(symbol for sequence in sequences for symbol in (*sequence, _BORDER)),
        ]
        self._before = list(range(-1, len(self._symbols) - 1))
        self._after = list(range(1, len(self._symbols) + 1))
        self.places = defaultdict(set)
        for pos, pair in self._pairs_at(range(len(self._symbols) - 1)):
            self.places[pair].add(pos)

    def replace(self, pair: tuple[int, int], symbol: int) -> set[tuple[int, int]]:
        """Replace occurrences of ``pair`` with ``symbol`` from left to right, and return the newly created pairs."""
        new_pairs = set()
        for left in sorted(self.places[pair]):
            if self._symbols[left] == _GONE:
                continue
            right = self._after[left]
            prev_pos = self._before[left]
            next_pos = self._after[right]
            for pos, old_pair in self._pairs_at([prev_pos, left, right]):
                self.places[old_pair].discard(pos)
            self._symbols[left], self._symbols[right] = symbol, _GONE
            self._after[left], self._before[next_pos] = next_pos, left
            for pos, new_pair in self._pairs_at([prev_pos, left]):
                self.places[new_pair].add(pos)
                new_pairs.add(new_pair)
        return new_pairs

    def sequences(self) -> list[list[int]]:
        """Return the remaining symbols of each sequence."""
        sequences = []
        for symbol in self._symbols[:-1]:
            if symbol == _BORDER:
                sequences.append([])
            elif symbol != _GONE:
                sequences[-1].append(symbol)
        return sequences

    def _pairs_at(self, positions: Iterable[int]) -> list[tuple[int, tuple[int, int]]]:
        pairs = (
            (pos, (self._symbols[pos], self._symbols[self._after[pos]]))
            for pos in positions
        )
        return [(pos, pair) for pos, pair in pairs if _BORDER not in pair]
