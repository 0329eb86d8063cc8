"""Turn-by-turn reference implementation of conversation repair, plus a synthetic conversation generator."""

import random
import re
from functools import cache
from itertools import pairwise

import pyarrow as pa

CONVERSATION_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")


def conversation_table(rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(CONVERSATION_SCHEMA.names, row)) for row in rows], CONVERSATION_SCHEMA
    )


def generate_messy_turns(conv_id, n_turns: int, seed: int = 0) -> list[tuple]:
    """Generate synthetic turns that include nulls, duplicate turn numbers, duplicate rows and unknown roles."""
    rng = random.Random(f"{conv_id} {seed}")
    roles = ["user", "assistant"] * 4 + [
        "system",
        "system",
        "tool",
        "ai",
        "User",
        "",
        None,
    ]
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "Again.",
        "Again.",
        "cut off",
        "Really?\n",
        "é ",
        "Fine.  ",
    ]
    rows = []
    for index in range(n_turns):
        turn = rng.choice([index] * 6 + [index - 1, index + 3, None])
        rows.append(
            (
                conv_id,
                turn,
                rng.choice(roles),
                rng.choice([*texts, *[f"Line {index}!"] * 12]),
            )
        )
        rows += rows[-1:] * (rng.random() < 0.05)
    return rows


def reference_repair(rows: list[tuple]) -> dict:
    """Return the report and ``repaired`` role/text pairs for one conversation's ``(turn, role, text)`` rows."""
    rows = [
        (turn, " " if role is None else role, " " if text is None else text)
        for turn, role, text in rows
    ]
    rows.sort(key=lambda row: (row[0] is not None, row))
    turns = [(role, text) for _, role, text in rows]
    errors = []
    for index, (role, text) in enumerate(turns):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace or (role, text) in turns[:index]:
            errors.append("duplicate" if non_whitespace else "blank")
        else:
            errors.append(None if non_whitespace[-1] in ".!?" else "truncated")

    @cache
    def find_min_cost_repair(index: int, prev_role: str, insertions: int) -> tuple:
        candidates = (
            [(0, "", ())]
            if index == len(turns) and prev_role in ("", "a")
            else [(float("inf"), "", ())]
        )
        edits = [
            ("I", 2, (role, "")) for role in ("user", "assistant") if insertions < 3
        ]
        if index < len(turns):
            cost, audit, suffix = find_min_cost_repair(index + 1, prev_role, 0)
            candidates.append((3 + cost, "D" + audit, suffix))
            if errors[index] in (None, "truncated"):
                penalty = errors[index] == "truncated"
                edits.append(("K", penalty, turns[index]))
                edits += [
                    ("R", 2 + penalty, (role, turns[index][1]))
                    for role in ("user", "assistant")
                ]
        for edit, edit_cost, turn in edits:
            if turn[0] and prev_role + turn[0][0] in ("s", "u", "su", "ua", "au"):
                cost, audit, suffix = find_min_cost_repair(
                    index + (edit != "I"), turn[0][0], (insertions + 1) * (edit == "I")
                )
                candidates.append((edit_cost + cost, edit + audit, (turn, *suffix)))
        return min(candidates)

    for index in reversed(range(len(turns))):
        for prev_role in ("", "s", "u", "a"):
            find_min_cost_repair(index, prev_role, 0)
    cost, audit, repaired_turns = find_min_cost_repair(0, "", 0)
    assert VALID_ROLE_SEQUENCE.fullmatch("".join(role[0] for role, _ in repaired_turns))
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    return {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{error: errors.count(error) for error in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            role[:1] + next_role[:1] not in ("su", "ua", "au")
            for (role, _), (next_role, _) in pairwise(turns)
        ),
        "cost": cost,
        "audit": audit,
        "repaired": list(repaired_turns),
    }


def reference_repair_by_id(rows: list[tuple]) -> dict:
    conversations = {}
    for conv_id, *row in rows:
        conversations.setdefault(conv_id, []).append(tuple(row))
    return {
        conv_id: reference_repair(turns) for conv_id, turns in conversations.items()
    }
