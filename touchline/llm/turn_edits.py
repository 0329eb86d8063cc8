"""Minimum-cost edits that make conversation roles alternate, computed by min-plus matrix multiplication.

A conversation is valid if it is empty, or has an optional system turn followed by user/assistant pairs. A sequence
of turns is summarized by a :class:`Transfer` matrix, which holds the minimum-cost edits for each pair of start and end
states. Transfers compose by multiplication, so each grammar rule is evaluated once and reused for all its occurrences.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from operator import matmul
from typing import NamedTuple

from touchline.llm.grammar import FIRST_RULE_ID, re_pair

# A state is the initial of the most recent role. Each state has one role that can be inserted or assigned next.
START_STATE = ""
NEXT_ROLE = {START_STATE: "user", "s": "user", "u": "assistant", "a": "user"}

# Costs to keep (K), relabel (R), delete (D) or insert (I) a turn, and the penalty for retaining a truncated turn.
EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED_COST = 1

# A turn is encoded as its role's initial or OTHER_ROLE (uppercase if truncated), or as MUST_GO if it must be deleted.
ROLE_INITIALS = "sua"
OTHER_ROLE = "o"
MUST_GO = "-"
# End-of-conversation marker. It completes the last pair and resets the state to START_STATE.
END_SYMBOL = "$"

# A rope is a string or a pair of ropes, which allows concatenation without copying.
Rope = str | tuple


class EditPath(NamedTuple):
    """The total cost of a sequence of edits and its edit script (``audit``), with one letter per edit."""

    cost: int
    audit: Rope


class Transfer:
    """A min-plus matrix where ``ways[source][target]`` is the minimum-cost edit path, with ties broken alphabetically.

    Paths from each state are stored in alphabetical order of their edit scripts. Insertions belong to the turn they
    precede, so no script for a sequence is a prefix of another, and that order breaks all ties without reading a rope.
    """

    def __init__(self, candidates: dict[str, Iterable[tuple[str, EditPath]]]):
        """Keep the cheapest path per state pair. Each state's ``(target, path)`` candidates must be in script order."""
        self.ways = {source: {} for source in candidates}
        for source, best_paths in self.ways.items():
            for target, path in candidates[source]:
                if target not in best_paths or path.cost < best_paths[target].cost:
                    best_paths.pop(target, None)
                    best_paths[target] = path

    def __matmul__(self, other: "Transfer") -> "Transfer":
        def extend_paths(paths: dict[str, EditPath]) -> Iterator[tuple[str, EditPath]]:
            for intermediate, prefix in paths.items():
                for target, suffix in other.ways[intermediate].items():
                    yield target, EditPath(
                        prefix.cost + suffix.cost, (prefix.audit, suffix.audit)
                    )

        return Transfer(
            {source: extend_paths(paths) for source, paths in self.ways.items()}
        )


def compute_transfers(sequences: Sequence[str]) -> list[Transfer]:
    """Compute the transfer matrix of each non-empty symbol sequence, bottom-up over a shared Re-Pair grammar."""
    grammar = re_pair([sequence.encode() for sequence in sequences])
    roles = ROLE_INITIALS + OTHER_ROLE
    transfers = {
        ord(symbol): _symbol_transfer(symbol)
        for symbol in (*roles, *roles.upper(), MUST_GO, END_SYMBOL)
    }
    for symbol, (left, right) in enumerate(grammar.rules, FIRST_RULE_ID):
        transfers[symbol] = transfers[left] @ transfers[right]
    return [
        reduce(matmul, map(transfers.get, sequence)) for sequence in grammar.sequences
    ]


def leaves(rope: Rope) -> Iterator[str]:
    """Yield the leaf strings of a rope from left to right."""
    stack = [rope]
    while stack:
        if isinstance(node := stack.pop(), str):
            yield node
        else:
            stack += reversed(node)


def apply_edits(
    symbols: str, edit_script: str, state: str = START_STATE
) -> Iterator[tuple[int | None, str | None]]:
    """Yield each output turn's index in ``symbols`` (None if inserted) and its new role (None if kept as is)."""
    index = 0
    for edit in edit_script:
        if edit != "D":
            new_role = None if edit == "K" else NEXT_ROLE[state]
            yield None if edit == "I" else index, new_role
            state = new_role[0] if new_role else symbols[index].lower()
        index += edit != "I"


def _symbol_transfer(symbol: str) -> Transfer:
    return Transfer(
        {
            state: sorted(
                _enumerate_edit_paths(symbol, state),
                key=lambda candidate: candidate[1].audit,
            )
            for state in NEXT_ROLE
        }
    )


def _enumerate_edit_paths(symbol: str, state: str) -> Iterator[tuple[str, EditPath]]:
    """Yield each ``(next_state, path)`` for a symbol after up to two insertions. A third would revisit a state."""
    for insertions in ("", "I", "II"):
        for edit, next_state in _allowed_edits(symbol.lower(), state):
            keeps_truncated = symbol.isupper() and edit != "D"
            yield next_state, EditPath(
                sum(map(EDIT_COSTS.get, insertions + edit))
                + TRUNCATED_COST * keeps_truncated,
                insertions + edit,
            )
        state = NEXT_ROLE[state][0]


def _allowed_edits(symbol: str, state: str) -> list[tuple[str, str]]:
    if symbol == END_SYMBOL:
        return [("", START_STATE)] if state in (START_STATE, "a") else []
    if symbol == MUST_GO:
        return [("D", state)]
    expected = NEXT_ROLE[state][0]
    can_keep = symbol == expected or (state, symbol) == (START_STATE, "s")
    return [("D", state), ("R", expected), *([("K", symbol)] if can_keep else [])]
