"""Group a Parquet table's files by layout, reading all their footers on the executors."""

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from touchline.sources.files import (
    resolve_arrow_path,
    is_file,
    list_files,
    opens_in_tasks,
    qualify_path,
    read_tail,
)
from touchline.sources.parquet_types import (
    SPARK_METADATA_KEY,
    leaf_kinds,
    infer_storage_schema,
)

_LAYOUT_SUMMARY_SCHEMA = pa.schema(
    {"layout": pa.string(), "rows": pa.int64(), "files": pa.list_(pa.string())}
)
# A Parquet file ends with its footer, a 4-byte footer length and a 4-byte magic number.
_TRAILER_BYTES = 8


@dataclass
class FileLayout:
    """A group of files with the same schema and partition structure, readable in a single scan.

    Attributes:
        stored: The schema of the files, using storage types.
        leaf_kinds: For each column, the kinds of its primitive leaves in depth-first order.
        partitions: For each partition column, how many levels above the files its ``name=value`` folder is.
    """

    stored: StructType
    leaf_kinds: list[list[str]]
    partitions: dict[str, int]
    rows: int = 0
    files: list[str] = field(default_factory=list)


def discover_file_layouts(spark: SparkSession, path: str) -> list[FileLayout]:
    """Return the layouts at or below ``path``, in descending order of column count and then row count.

    As in Spark's own listing, only the path is collected to the driver for each file. Footers are read on the driver,
    without a job, if ``path`` is a single file or is on a file system that only Hadoop supports.
    """
    root = qualify_path(spark, path)
    if is_file(spark, path):
        summaries = _summarize_layouts(
            root, [root], partial(_read_footer_via_hadoop, spark)
        )
    elif opens_in_tasks(root):
        files = (
            list_files(spark, path)
            .select("path")
            .coalesce(spark.sparkContext.defaultParallelism)
        )
        summaries = files.mapInArrow(
            partial(_summarize_layouts_in_task, root),
            from_arrow_schema(_LAYOUT_SUMMARY_SCHEMA),
        ).toArrow()
    else:
        files = (row.path for row in list_files(spark, path).select("path").collect())
        summaries = _summarize_layouts(
            root, files, partial(_read_footer_via_hadoop, spark)
        )

    layouts = {}
    for summary in summaries.sort_by("layout").to_pylist():
        if summary["layout"] not in layouts:
            _, kinds, partitions, storage_schema = json.loads(summary["layout"])
            layouts[summary["layout"]] = FileLayout(
                StructType.fromJson(storage_schema), kinds, partitions
            )
        layouts[summary["layout"]].rows += summary["rows"]
        layouts[summary["layout"]].files += summary["files"]
    return sorted(
        layouts.values(), key=lambda layout: (-len(layout.leaf_kinds), -layout.rows)
    )


def _summarize_layouts_in_task(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield from _summarize_layouts(
        root,
        (file for batch in batches for file in batch["path"].to_pylist()),
        _read_footer,
    ).to_batches()


def _summarize_layouts(
    root: str, files: Iterable[str], read_footer: Callable[[str], pq.FileMetaData]
) -> pa.Table:
    summaries, layout_cache = {}, {}
    for file in files:
        footer, partitions = read_footer(file), _parse_partition_depths(root, file)
        if (
            signature := (*_get_schema_signature(footer), *partitions.items())
        ) not in layout_cache:
            leaves = [
                (leaf.path, leaf.max_repetition_level, leaf.physical_type)
                for leaf in footer.schema
            ]
            layout_cache[signature] = json.dumps(
                [
                    leaves,
                    leaf_kinds(footer),
                    partitions,
                    infer_storage_schema(footer).jsonValue(),
                ]
            )
        layout = layout_cache[signature]
        summary = summaries.setdefault(
            layout, {"layout": layout, "rows": 0, "files": []}
        )
        summary["rows"] += footer.num_rows
        summary["files"].append(file)
    return pa.Table.from_pylist(list(summaries.values()), _LAYOUT_SUMMARY_SCHEMA)


def _get_schema_signature(footer: pq.FileMetaData) -> tuple[str, bytes | None, bool]:
    """Return a key covering all schema metadata. Skips the schema text's first line, which is only the object repr."""
    metadata = footer.metadata or {}
    return (
        str(footer.schema).partition("\n")[2],
        metadata.get(b"ARROW:schema"),
        SPARK_METADATA_KEY in metadata,
    )


def _parse_partition_depths(root: str, file: str) -> dict[str, int]:
    folders = file.removeprefix(root).split("/")[:-1] if file.startswith(root) else []
    segments = (
        (folder.partition("="), len(folders) - i) for i, folder in enumerate(folders)
    )
    return {
        unquote(name): depth
        for (name, separator, _), depth in segments
        if name and separator
    }


def _read_footer(file: str) -> pq.FileMetaData:
    file_system, arrow_path = resolve_arrow_path(file)
    return pq.read_metadata(arrow_path, filesystem=file_system)


def _read_footer_via_hadoop(spark: SparkSession, file: str) -> pq.FileMetaData:
    footer_length = int.from_bytes(read_tail(spark, file, _TRAILER_BYTES)[:4], "little")
    return pq.read_metadata(
        pa.BufferReader(read_tail(spark, file, footer_length + _TRAILER_BYTES))
    )
