"""Repair the structure of conversations so that a chat template can render them.

Spark sorts the turns, detects defects and encodes each conversation as a string of symbols. Only these strings are sent
to Python, where :mod:`touchline.llm.turn_edits` computes the edits for a whole batch from one grammar. A conversation
too large for one row is split into parts, whose transfer matrices are computed in parallel and then tree-reduced.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice
from operator import matmul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from touchline.llm import turn_edits
from touchline.llm.batches import split_by_size
from touchline.llm.turn_edits import (
    END_SYMBOL,
    MUST_GO,
    OTHER_ROLE,
    ROLE_INITIALS,
    START_STATE,
    Transfer,
    EditPath,
)
from touchline.scaling.joins import broadcast_if_small, lookup_join
from touchline.scaling.look_back import LookBackSpec
from touchline.scaling.scratch import materialize
from touchline.scaling.segments import task_rows

DEFECT_TYPES = ("blank", "duplicate", "truncated")
# Per-conversation counts, each summed over the conversation's parts.
COUNT_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal", "cost")

# Target part size, exceeded by at most one turn. Each turn adds TURN_BYTES of overhead on top of its text.
PART_BYTES = 2**20
TURN_BYTES = 256
# Approximate number of symbols per grammar, which bounds a task's memory usage.
GRAMMAR_SYMBOLS = 100_000
# Maximum number of a conversation's matrices multiplied in one task, so two reduction levels cover 100 TB.
STRETCH_MATRICES = 10_000

_SORT_COLUMNS = ("turn", "role", "text")
# Boundary columns for a segment of turns, with the values used when it spans the whole conversation.
_BOUNDARY_DEFAULTS = {"is_last": True, "before": START_STATE, "after": START_STATE}
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SENTENCE_ENDS = ".!?"

_KEPT_TURNS_TYPE = pa.list_(pa.struct({"place": pa.int32(), "role": pa.string()}))
_EDITS_TYPE = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "survivors": _KEPT_TURNS_TYPE}
)
_TRANSITIONS_TYPE = pa.list_(
    pa.struct({"before": pa.string(), "after": pa.string(), "cost": pa.int64()})
)


def repair_conversations(turns: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Repair conversations given as rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Returns one row per conversation, with ``is_whole`` set. A conversation larger than ``part_bytes`` is instead split
    into rows numbered by ``part``. The edits minimize its total cost regardless of where it is split. Each row has:

    - ``repaired``: the repaired turns, each with ``role``, ``text`` and its original ``turn`` (null if inserted).
    - ``audit``: the edit script as initials (Keep, Rerole, Delete, Insert). Cost ties are broken alphabetically.
    - ``cost``: the cost of the edits according to ``turn_edits.EDIT_COSTS``.
    - ``blank``, ``duplicate``, ``truncated``: turn counts by first matching defect: whitespace only, same role and text
      as an earlier turn, or no final ``.``, ``!`` or ``?``. Blank and duplicate turns are always deleted.
    - ``gaps`` and ``illegal``: counts of skipped turn numbers and of invalid role transitions between adjacent turns.

    Turns are sorted by number (nulls first), then by role and text. Roles are identified by their first letter. A null
    role or text becomes a single space, and all rows with a null ``conv_id`` form one conversation. Repeated rows count
    as duplicates. Text is never split or shortened, however long. Empty input produces empty output.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
        for name in ("role", "text")
    )
    turns = turns.select("conv_id", F.col("turn").cast("bigint"), role, text)
    sizes = turns.groupBy("conv_id").agg(F.sum(_size()).alias("size"))
    oversized_ids = materialize(
        sizes.where(F.col("size") > part_bytes).select("conv_id")
    )
    if oversized_ids.isEmpty():
        return _apply_edits(_group_whole_conversations(turns))
    oversized_ids = broadcast_if_small(oversized_ids)
    regular, oversized = (
        lookup_join(turns, oversized_ids, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return _apply_edits(_group_whole_conversations(regular)).union(
        _apply_edits(_split_conversations(oversized, part_bytes))
    )


def build_repair_report(parts: DataFrame) -> DataFrame:
    """Aggregate :func:`repair_conversations` output into ``COUNT_COLUMNS`` and the full ``audit`` per conversation."""
    audit = F.array_join(
        F.sort_array(F.collect_list(F.struct("part", "audit")))["audit"], ""
    )
    return parts.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS), audit.alias("audit")
    )


def _size() -> Column:
    return F.octet_length("text").cast("bigint") + F.octet_length("role") + TURN_BYTES


def _group_whole_conversations(turns: DataFrame) -> DataFrame:
    """Aggregate each conversation into a single part. Both windows and the aggregation share one shuffle."""
    turn_window = Window.partitionBy("conv_id").orderBy(*_SORT_COLUMNS)
    duplicate_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    annotated = (
        turns.repartition("conv_id")
        .withColumn("times_seen", F.row_number().over(duplicate_window) - 1)
        .withColumns(
            {
                "previous": F.lag(F.struct("turn", "role")).over(turn_window),
                "part": F.lit(0).cast("bigint"),
            }
        )
    )
    return _with_boundary_defaults(_aggregate_parts(annotated)).withColumn(
        "is_whole", F.lit(True)
    )


def _with_boundary_defaults(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: F.lit(value) for name, value in _BOUNDARY_DEFAULTS.items()}
    )


def _split_conversations(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Split conversations into parts. Look-backs spread each one across tasks, even if many rows are identical."""
    rows = materialize(
        turns.withColumns(
            {"row": F.monotonically_increasing_id(), "digest": F.sha2("text", 256)}
        )
    )
    duplicate_spec = LookBackSpec(
        ["conv_id", "role", "digest"], ["turn", "row"], totals={"times_seen": F.lit(1)}
    )
    previous = {"previous": F.last(F.struct("turn", "role"))}
    turn_spec = LookBackSpec(
        ["conv_id"],
        [*_SORT_COLUMNS, "row"],
        1,
        previous=previous,
        totals={"offset": _size()},
    )
    annotated = turn_spec.over(duplicate_spec.over(rows), is_costly=True).withColumn(
        "part", F.expr(f"offset DIV {part_bytes}")
    )
    parts = materialize(_aggregate_parts(annotated))

    matrices = parts.select(
        "conv_id",
        "part",
        F.arrow_udf(_compute_transitions, from_arrow_type(_TRANSITIONS_TYPE))(
            "symbols"
        ).alias("ways"),
    )
    states = broadcast_if_small(_resolve_boundary_states(materialize(matrices)))
    return lookup_join(parts, states, ["conv_id", "part"], "inner").withColumn(
        "is_whole", F.lit(False)
    )


def _resolve_boundary_states(matrices: DataFrame) -> DataFrame:
    """Return each part's ``before`` and ``after`` states on the minimum-cost path, and its ``is_last`` flag.

    Each segment of consecutive parts is reduced to one part by matrix multiplication, recursively, until one segment
    remains. Its boundary states are known, and each level propagates the states between its parts to the level below.
    """
    key = ["conv_id", "stretch"]
    parts = matrices.withColumn(
        "stretch", F.expr(f"part DIV {max(task_rows(matrices, STRETCH_MATRICES), 2)}")
    )
    if parts.where("stretch > 0").isEmpty():
        with_boundaries = _with_boundary_defaults(parts)
    else:
        segment_states = _resolve_boundary_states(
            materialize(
                parts.groupBy(key).applyInArrow(
                    _multiply_segment_matrices, matrices.schema
                )
            )
        )
        with_boundaries = lookup_join(
            parts,
            broadcast_if_small(segment_states.withColumnRenamed("part", "stretch")),
            key,
            "inner",
        )
    schema = with_boundaries.select(
        "conv_id", "part", *_BOUNDARY_DEFAULTS
    ).schema.toNullable()
    return materialize(
        with_boundaries.groupBy(key).applyInArrow(_resolve_segment_states, schema)
    )


def _aggregate_parts(annotated: DataFrame) -> DataFrame:
    """Return one row per part, with its defect counts, sorted ``turns`` and their ``symbols``."""
    last_char = F.right(F.rtrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    defect = F.when(last_char == "", "blank").when(F.col("times_seen") > 0, "duplicate")
    initial = F.left("role", F.lit(1))
    role = F.when(initial.isin(*ROLE_INITIALS), initial).otherwise(OTHER_ROLE)
    symbol = (
        F.when(F.isnull("fault"), role)
        .when(F.col("fault") == "truncated", F.upper(role))
        .otherwise(MUST_GO)
    )
    return (
        annotated.withColumn(
            "fault", defect.when(~last_char.isin(*_SENTENCE_ENDS), "truncated")
        )
        .groupBy("conv_id", "part")
        .agg(
            F.expr("sum(greatest(turn - previous.turn - 1, 0)) AS gaps"),
            *(F.count_if(F.col("fault") == name).alias(name) for name in DEFECT_TYPES),
            F.count_if(
                ~F.concat(F.left("previous.role", F.lit(1)), initial).isin(
                    *_VALID_ROLE_TRANSITIONS
                )
            ).alias("illegal"),
            F.sort_array(
                F.collect_list(
                    F.struct(*_SORT_COLUMNS, "times_seen", symbol.alias("symbol"))
                )
            ).alias("turns"),
        )
        .withColumn("symbols", F.array_join("turns.symbol", ""))
    )


def _apply_edits(parts: DataFrame) -> DataFrame:
    """Compute and apply the edits that take each part from its ``before`` state to its ``after`` state."""
    symbols = F.when(
        F.col("is_last"), F.concat("symbols", F.lit(END_SYMBOL))
    ).otherwise(F.col("symbols"))
    edits = F.arrow_udf(_min_cost_edits, from_arrow_type(_EDITS_TYPE))(
        symbols, "before", "after"
    )

    def build_turn(entry: Column) -> Column:
        original = F.get("turns", entry["place"])
        role = F.coalesce(entry["role"], original["role"])
        text = F.coalesce(original["text"], F.lit(""))
        return F.struct(
            role.alias("role"), text.alias("text"), original["turn"].alias("turn")
        )

    edited = parts.withColumn("edits", edits).select("*", "edits.*")
    return edited.select(
        "conv_id",
        "part",
        "is_whole",
        *COUNT_COLUMNS,
        "audit",
        F.transform("survivors", build_turn).alias("repaired"),
    )


def _min_cost_edits(symbols: pa.Array, before: pa.Array, after: pa.Array) -> pa.Array:
    """Return the minimum-cost edits for each row, deduplicating inputs so that each is computed only once."""
    index_by_row = {}
    rows = zip(symbols.to_pylist(), before.to_pylist(), after.to_pylist())
    inverse_indices = [index_by_row.setdefault(row, len(index_by_row)) for row in rows]

    def extract_edits(row: tuple[str, str, str], transfer: Transfer) -> tuple:
        sequence, start_state, end_state = row
        cost, rope = transfer.ways[start_state][end_state]
        audit = "".join(turn_edits.leaves(rope))
        return cost, audit, list(turn_edits.apply_edits(sequence, audit, start_state))

    unique_rows = list(index_by_row)
    batches = _batched_transfers([sequence for sequence, _, _ in unique_rows])
    results = [
        pa.array(list(map(extract_edits, unique_rows[batch], transfers)), _EDITS_TYPE)
        for batch, transfers in batches
    ]
    return pa.concat_arrays(results).take(inverse_indices)


def _compute_transitions(symbols: pa.Array) -> pa.Array:
    batches = _batched_transfers(symbols.to_pylist())
    return pa.concat_arrays(
        [_transfers_to_arrow(transfers) for _, transfers in batches]
    )


def _transfers_to_arrow(transfers: list[Transfer]) -> pa.Array:
    """Serialize transfer matrices to Arrow. Audits are dropped, but the entry order preserves their sort order."""

    def to_entries(transfer: Transfer) -> list[tuple]:
        return [
            (before, after, path.cost)
            for before, paths in transfer.ways.items()
            for after, path in paths.items()
        ]

    return pa.array(list(map(to_entries, transfers)), _TRANSITIONS_TYPE)


def _batched_transfers(sequences: list[str]) -> Iterator[tuple[slice, list[Transfer]]]:
    for start, stop in split_by_size(
        np.array(list(map(len, sequences))), GRAMMAR_SYMBOLS
    ):
        yield slice(start, stop), turn_edits.compute_transfers(sequences[start:stop])


def _multiplied(parts: pa.Table) -> Transfer:
    """Return the product of a segment's transfer matrices. Its ropes record the state before each part."""

    def build_state_transfer(entries: Iterable[dict]) -> Transfer:
        candidates = {state: [] for state in turn_edits.NEXT_ROLE}
        for entry in entries:
            candidates[entry["before"]].append(
                (entry["after"], EditPath(entry["cost"], entry["before"]))
            )
        return Transfer(candidates)

    return reduce(
        matmul, (build_state_transfer(entries.as_py()) for entries in parts["ways"])
    )


def _multiply_segment_matrices(stretch: pa.Table) -> pa.Table:
    transitions = _transfers_to_arrow([_multiplied(stretch.sort_by("part"))])
    return pa.table(
        {
            "conv_id": stretch["conv_id"][:1],
            "part": stretch["stretch"][:1],
            "ways": transitions,
        }
    )


def _resolve_segment_states(stretch: pa.Table) -> pa.Table:
    """Derive the states between a segment's parts from the segment's boundary states."""
    parts = stretch.sort_by("part")
    is_last, before, after = (parts[name][0].as_py() for name in _BOUNDARY_DEFAULTS)
    product = reduce(
        matmul,
        turn_edits.compute_transfers([END_SYMBOL] if is_last else []),
        _multiplied(parts),
    )
    states = list(
        islice(turn_edits.leaves(product.ways[before][after].audit), len(parts))
    )
    boundaries = {
        "is_last": [False] * (len(parts) - 1) + [is_last],
        "before": states,
        "after": [*states[1:], after],
    }
    return pa.table({"conv_id": parts["conv_id"], "part": parts["part"], **boundaries})
