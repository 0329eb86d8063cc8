"""Tests for conversation repair against a turn-by-turn reference implementation. All conversations are synthetic."""

import random
from collections import Counter
from itertools import pairwise, product

import pytest

from tests.llm import repair_by_hand as by_hand
from tests.llm.corpus import write_tables, with_conflicting_columns
from tests.support.compare import (
    assert_same_rows,
    collect_by_key,
    collect_rows,
    run_duckdb_query,
    read_stored_rows,
)
from touchline.llm import conversations, queries, queries_sql
from touchline.llm.conversations import repair_conversations, build_repair_report
from touchline.llm.grammar import FIRST_RULE_ID, re_pair
from touchline.llm.turn_edits import END_SYMBOL, START_STATE, leaves, compute_transfers


def collect_repair_results(parts_df) -> dict:
    reports = collect_by_key(build_repair_report(parts_df), "conv_id")
    for part in sorted(collect_rows(parts_df), key=lambda part: part["part"]):
        repaired_turns = reports[part["conv_id"]].setdefault("repaired", [])
        repaired_turns += [(turn["role"], turn["text"]) for turn in part["repaired"]]
    return {row.pop("conv_id"): row for row in reports.values()}


def test_re_pair_is_lossless_and_leaves_no_repeated_pairs():
    rng = random.Random(0)
    for _ in range(200):
        sequences = [
            bytes(rng.choices(b"aab", k=rng.randint(0, 30)))
            for _ in range(rng.randint(0, 6))
        ]
        rules, compressed = re_pair(sequences)
        expansions = [bytes([symbol]) for symbol in range(FIRST_RULE_ID)]
        for left, right in rules:
            expansions.append(expansions[left] + expansions[right])
        assert [
            b"".join(expansions[symbol] for symbol in sequence)
            for sequence in compressed
        ] == sequences
        assert set(
            Counter(
                pair for sequence in compressed for pair in pairwise(sequence)
            ).values()
        ) <= {1}


def test_re_pair_replaces_most_frequent_pair_first_and_shares_rules():
    rules, compressed = re_pair([b"ua" * 2**15, b"s" + b"ua" * 2**14, b"uaua"])
    assert rules[0] == tuple(b"ua") and len(rules) == 15
    assert compressed == [
        [FIRST_RULE_ID + 14] * 2,
        [ord("s"), FIRST_RULE_ID + 14],
        [FIRST_RULE_ID + 1],
    ]


def test_short_conversations_get_lexicographically_first_min_cost_audit():
    sequences = [
        "".join(symbols)
        for length in range(6)
        for symbols in product("suaoUA-", repeat=length)
    ]
    for sequence, transfer in zip(
        sequences, compute_transfers([sequence + END_SYMBOL for sequence in sequences])
    ):
        texts = (
            "" if symbol == "-" else f"{n}{'.' * symbol.islower()}"
            for n, symbol in enumerate(sequence)
        )
        expected = by_hand.reference_repair(
            list(zip(range(len(sequence)), sequence.lower(), texts))
        )
        cost, rope = transfer.ways[START_STATE][START_STATE]
        assert (cost, "".join(leaves(rope))) == (
            expected["cost"],
            expected["audit"],
        ), sequence


def test_repairs_example_conversation(spark):
    roles = ["system", "assistant", "user", "user", "tool", "user"]
    rows = zip(
        [7] * 6,
        range(0, 12, 2),
        roles,
        ["Be brief.", "Welcome.", "Hi!", "Hi!", None, "Hello"],
    )
    (part,) = collect_rows(
        repair_conversations(spark.createDataFrame(by_hand.conversation_table(rows)))
    )
    assert [tuple(turn.values()) for turn in part.pop("repaired")] == [
        ("system", "Be brief.", 0),
        ("user", "", None),
        ("assistant", "Welcome.", 2),
        ("user", "Hi!", 4),
        ("assistant", "Hello", 10),
    ]
    expected_counts = {
        "gaps": 5,
        "blank": 1,
        "duplicate": 1,
        "truncated": 1,
        "illegal": 4,
        "cost": 11,
    }
    assert part == {
        "conv_id": 7,
        "part": 0,
        "is_whole": True,
        **expected_counts,
        "audit": "KIKKDDR",
    }


@pytest.mark.parametrize("part_bytes", [conversations.PART_BYTES, 1_500, 1])
def test_messy_rows_match_reference_for_any_part_size(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(conversations, "GRAMMAR_SYMBOLS", 150)
    rows = [
        row
        for conv_id in (None, *range(80))
        for row in by_hand.generate_messy_turns(conv_id, 1 + (conv_id or 30) % 40)
    ]
    rows += [
        (100, None, None, None),
        (101, 0, "user", "long " * 400_000),
        (101, 1, "assistant", "Yes."),
    ]
    turns_df = spark.createDataFrame(by_hand.conversation_table(rows))
    parts_df = repair_conversations(
        with_conflicting_columns(turns_df, "part", "audit", "previous", "row"),
        part_bytes,
    )
    assert collect_repair_results(parts_df) == by_hand.reference_repair_by_id(rows)


def test_skewed_conversation_is_split_across_tasks(spark, tiny_tasks):
    rows = [
        *by_hand.generate_messy_turns(1, 250),
        *[(1, None, "user", "Again.")] * 100,
        *by_hand.generate_messy_turns(2, 5),
    ]
    parts_df = repair_conversations(
        spark.createDataFrame(by_hand.conversation_table(rows)), part_bytes=5_000
    )
    assert collect_repair_results(parts_df) == by_hand.reference_repair_by_id(rows)
    sizes = parts_df.selectExpr(
        "conv_id", "is_whole", "length(replace(audit, 'I')) AS turns"
    ).collect()
    assert max(size.turns for size in sizes) <= 20 and [
        size.conv_id for size in sizes if size.is_whole
    ] == [2]


def test_matrices_per_task_are_bounded(spark, monkeypatch):
    original_multiply = conversations._multiplied

    def multiply_with_limit(parts):
        if len(parts) > 5:
            raise MemoryError(f"One task got {len(parts)} matrices")
        return original_multiply(parts)

    monkeypatch.setattr(conversations, "STRETCH_MATRICES", 5)
    monkeypatch.setattr(conversations, "_multiplied", multiply_with_limit)
    # In a run of same-role turns, every other turn can be relabelled, so cost ties span all matrix batches.
    rows = [(30, turn, "user", f"Question {turn}?") for turn in range(61)]
    rows += [
        row
        for conv_id in (None, *range(30))
        for row in by_hand.generate_messy_turns(conv_id, 1 + 4 * (conv_id or 7))
    ]
    parts_df = repair_conversations(
        spark.createDataFrame(by_hand.conversation_table(rows)), part_bytes=500
    )
    assert collect_repair_results(parts_df) == by_hand.reference_repair_by_id(rows)
    assert parts_df.filter("part >= 5 * 5").count()


def test_empty_input_returns_no_rows(spark):
    assert (
        repair_conversations(
            spark.createDataFrame(by_hand.conversation_table([]))
        ).collect()
        == []
    )


def test_plan_has_one_shuffle_and_excludes_text_from_python_udf(spark, small_dir):
    plan = (
        queries.repaired_conversations(spark, small_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    (python_node,) = [line for line in plan.splitlines() if "EvalPython" in line]
    assert plan.count("Exchange") == 1 and "text#" not in python_node


@pytest.mark.parametrize("table", ["given", "odd"])
def test_query_matches_sql_and_reference(spark, medium_dir, tmp_path, table):
    messy_table = by_hand.conversation_table(
        [
            row
            for conv_id in range(40)
            for row in by_hand.generate_messy_turns(conv_id, 9)
        ]
    )
    data_dir = (
        medium_dir
        if table == "given"
        else write_tables(tmp_path, conversations=messy_table)
    )
    parts_df = queries.repaired_conversations(spark, data_dir)
    assert_same_rows(
        build_repair_report(parts_df).drop("cost", "audit"),
        run_duckdb_query(data_dir, queries_sql.CONVERSATION_ERRORS_SQL),
    )
    assert collect_repair_results(parts_df) == by_hand.reference_repair_by_id(
        [tuple(row.values()) for row in read_stored_rows(data_dir, "conversations")]
    )
