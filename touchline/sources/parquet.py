"""Read Parquet tables written by other tools, handling partitions, nanosecond timestamps and mixed schemas.

By default, Spark infers the schema from a single footer and rejects nanosecond timestamps. This module scans each file
layout separately and widens the results to a common schema. Predicate pushdown and column pruning still apply.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import named
from touchline.functions.widening import common_type, widen_fields
from touchline.sources.files import limit_listing_parallelism, recursive_reader
from touchline.sources.footers import FileLayout, discover_file_layouts
from touchline.sources.parquet_types import convert_stored_value, needs_conversion

# The placeholder that Spark, Hive and Arrow use for a null partition value in folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file, or all files under a folder recursively, as one table.

    Columns are matched by name, and columns missing from a file are filled with nulls. Types that differ between files
    are widened by ``common_type``. Nanosecond timestamps, including nested ones, are truncated to microseconds with no
    time zone shift. A ``name=value`` folder becomes the partition column ``name``, always as a string, so values such
    as ``007`` are preserved. The result doesn't depend on file names or the session time zone.

    Types that Spark doesn't support are converted: durations of any unit to intervals, half-precision floats to
    ``float``, and times of day and UUIDs to their standard string form.
    """
    layouts = discover_file_layouts(spark, path)
    if not layouts:
        raise FileNotFoundError(f"There are no Parquet files at {path}")
    if len(layouts) == 1:
        return _scan_layout(spark, layouts[0], [path])
    scans = [_scan_layout(spark, layout, layout.files) for layout in layouts]
    schema = reduce(common_type, (scan.schema for scan in scans))

    def conform_to_schema(df: DataFrame) -> DataFrame:
        return df.select(
            widen_fields(F.struct(*map(named, df.columns)), df.schema, schema)
        )

    return reduce(DataFrame.union, map(conform_to_schema, scans))


def _scan_layout(
    spark: SparkSession, layout: FileLayout, paths: list[str]
) -> DataFrame:
    schema = layout.stored
    if not any(map(needs_conversion, layout.leaf_kinds)):
        # Use Spark's schema inference when it can read the file, to preserve vectors, variants and column metadata.
        schema = (
            recursive_reader(spark, layout.files[0]).parquet(layout.files[0]).schema
        )
    with limit_listing_parallelism(spark):
        df = recursive_reader(spark, paths[0]).schema(schema).load(paths, "parquet")

    columns = {name: named(name) for name in schema.names}
    for field, kinds in zip(schema, layout.leaf_kinds, strict=True):
        if needs_conversion(kinds):
            columns[field.name] = convert_stored_value(
                named(field.name), field.dataType, iter(kinds)
            )
    for name, depth in layout.partitions.items():
        resolved_name = next(
            (existing for existing in columns if existing.lower() == name.lower()), name
        )
        columns[resolved_name] = _extract_partition_value(
            df.metadataColumn("_metadata")["file_path"], depth
        )
    return df.select(*columns.values()).toDF(*columns)


def _extract_partition_value(file_url: Column, depth: int) -> Column:
    """Extract and URL-decode the partition value from the folder ``depth`` levels above the file.

    Spark would decode each escaped byte as a separate character, corrupting non-ASCII folder names written by Arrow.
    """

    def percent_decode(text: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text
        )

    folder = F.substring_index(F.substring_index(file_url, "/", -1 - depth), "/", 1)
    return F.nullif(
        percent_decode(percent_decode(F.substr(folder, F.instr(folder, "=") + 1))),
        F.lit(NULL_PARTITION),
    )
