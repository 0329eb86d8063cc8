"""Read JSON store files of any size in parallel, without loading a whole file into memory.

The first pass summarizes each byte range, and the second parses the spans derived from those summaries
(:mod:`touchline.functions.json_spans`). In between, one task per file combines the summaries, which take about 100
bytes per range. Records are never shuffled.
"""

import json
import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.functions import json_spans
from touchline.scaling.joins import broadcast_if_small, lookup_join
from touchline.scaling.scratch import materialize
from touchline.sources.files import resolve_arrow_path

# A task keeps one range in memory at a time, plus any record that crosses the range boundary.
RANGE_BYTES = 4 * 2**20
TASK_BYTES = 128 * 2**20

_FILE_FIELDS = {"path": "string", "length": "int64"}
_OUTLINE_SCHEMA = pa.schema(_FILE_FIELDS | {"start": "int64", "outlines": "string"})
_SPAN_SCHEMA = pa.schema(
    _FILE_FIELDS
    | {"start": "int64", "stop": "int64", "before": "string", "after": "string"}
)
# Each row is either a record or a marker that its section opens the target table, closes a table or is malformed.
_PARSED_RECORD_SCHEMA = pa.schema(
    {
        "path": "string",
        "section": "int64",
        "note": "string",
        "doc_id": "string",
        "record": "string",
    }
)


def split_table_members(
    files_df: DataFrame, table: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return one row per member of ``table``, with ``path``, ``doc_id`` and the JSON ``record``.

    ``files_df`` must have ``path`` and ``length`` columns. The result matches parsing each file as a whole: for
    duplicate tables or keys, the last occurrence is kept. A file that isn't a fully valid UTF-8 JSON object yields no
    rows. A file whose size changes during the read raises an error.
    """
    total_bytes = files_df.select(F.sum("length")).first()[0] or 0
    cores = files_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        math.ceil(total_bytes / TASK_BYTES), min(cores, 1 + total_bytes // range_bytes)
    )
    start_offsets = F.expr(
        f"explode(sequence(0L, length - 1, {range_bytes}L)) AS start"
    )
    ranges_df = (
        files_df.where("length > 0")
        .select(*_FILE_FIELDS, start_offsets)
        .repartition(num_tasks)
    )
    summaries_df = ranges_df.mapInArrow(
        partial(_outline_ranges, range_bytes), from_arrow_schema(_OUTLINE_SCHEMA)
    )
    spans_df = (
        summaries_df.groupBy("path")
        .applyInArrow(_compute_file_spans, from_arrow_schema(_SPAN_SCHEMA))
        .repartition(num_tasks)
    )
    return _deduplicate_by_key(
        _filter_table_records(
            materialize(
                spans_df.mapInArrow(
                    partial(_parse_spans, table),
                    from_arrow_schema(_PARSED_RECORD_SCHEMA),
                )
            )
        )
    )


def _outline_ranges(
    range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row, file in _iter_rows_with_file(batches):
        start, stop = (
            _skip_escapes(file, offset)
            for offset in (row["start"], row["start"] + range_bytes)
        )
        if start < stop:
            summaries = json_spans.summarize_range(
                file.read_at(stop - start, start), start
            )
            yield pa.RecordBatch.from_pylist(
                [row | {"outlines": json.dumps(summaries)}], _OUTLINE_SCHEMA
            )


def _skip_escapes(file: pa.NativeFile, offset: int) -> int:
    """Return the first position at or after ``offset`` that doesn't follow a backslash, capped at the file size."""
    while 0 < offset < file.size() and file.read_at(1, offset - 1) == b"\\":
        offset += 1
    return min(offset, file.size())


def _compute_file_spans(ranges: pa.Table) -> pa.Table:
    (file_info,) = ranges.select(list(_FILE_FIELDS)).slice(0, 1).to_pylist()
    split_points = json_spans.find_split_points(
        json.loads(text.as_py()) for text in ranges.sort_by("start")["outlines"]
    )
    spans = [
        file_info | {"start": start, "stop": stop, "before": before, "after": after}
        for (start, before), (stop, after) in pairwise(split_points)
    ]
    return pa.Table.from_pylist(spans, _SPAN_SCHEMA)


def _parse_spans(
    table: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse spans into sections numbered in file order: even if they continue a table, odd if they open ``table``."""
    for span, file in _iter_rows_with_file(batches):
        content = file.read_at(span["stop"] - span["start"], span["start"])
        rows = []
        try:
            sections = json_spans.parse_sections(
                content, span["before"], span["after"], table
            )
        except ValueError:
            sections, rows = [], [{"path": span["path"], "note": "damaged"}]
        for opens_table, section in enumerate(sections):
            if section:
                section_key = {
                    "path": span["path"],
                    "section": 2 * span["start"] + opens_table,
                }
                rows += [
                    section_key | {"note": marker}
                    for marker in ["opens"] * opens_table + ["closes"] * section.closes
                ]
                rows += [
                    section_key
                    | {
                        "doc_id": key.encode(errors="replace"),
                        "record": json.dumps(value, separators=",:"),
                    }
                    for key, value in section.members.items()
                ]
        yield pa.RecordBatch.from_pylist(rows, _PARSED_RECORD_SCHEMA)


def _iter_rows_with_file(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.NativeFile]]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        file_system, arrow_path = resolve_arrow_path(row["path"])
        with file_system.open_input_file(arrow_path) as file:
            if file.size() != row["length"]:
                raise OSError(f"{row['path']} changed while it was read")
            yield row, file


def _filter_table_records(parsed_df: DataFrame) -> DataFrame:
    """Keep the records in the last occurrence of the target table in each well-formed file."""
    bounds_df = (
        parsed_df.where("note IS NOT NULL")
        .groupBy("path")
        .agg(
            F.expr("max(section) FILTER (WHERE note = 'opens') AS opening"),
            F.expr("collect_list(section) FILTER (WHERE note = 'closes') AS closings"),
            F.expr("bool_or(note = 'damaged') AS is_damaged"),
        )
        .where("NOT is_damaged")
        .selectExpr(
            "path",
            "opening",
            "array_min(filter(closings, closing -> closing >= opening)) AS closing",
        )
    )
    records_df = lookup_join(
        parsed_df.where("note IS NULL"),
        broadcast_if_small(materialize(bounds_df)),
        ["path"],
        "inner",
    )
    return records_df.where("section BETWEEN opening AND closing")


def _deduplicate_by_key(records_df: DataFrame) -> DataFrame:
    """Keep the last record per file and key. Duplicates are rare, so they are detected without the record payloads."""
    key_bounds_df = records_df.groupBy("path", "doc_id").agg(
        F.min("section").alias("first"), F.max("section").alias("last")
    )
    duplicates_df = broadcast_if_small(materialize(key_bounds_df.where("first < last")))
    deduplicated_df = lookup_join(records_df, duplicates_df, ["path", "doc_id"]).where(
        "last IS NULL OR section = last"
    )
    return deduplicated_df.select("path", "doc_id", "record")
