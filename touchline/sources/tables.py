"""Read a data directory's input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.scaling.groups import ensure_parallelism
from touchline.scaling.scratch import materialize
from touchline.schemas import TABLES
from touchline.session import session_settings, write_parquet
from touchline.sources.files import is_file, qualify_path
from touchline.sources.parquet import read_parquet

# Estimated file open cost for imports. Spark's 4 MB default would compact every 32 small files into another small file.
FILE_OPEN_COST_BYTES = 2**19


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path to ``<table_name>.parquet``, which may be a single file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a full table with its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_matches(spark: SparkSession, path: str) -> DataFrame:
    """Read a cleaned match table, adding an empty ``competition`` and a generated ``match_id`` if they are missing."""
    matches = read_parquet(spark, path)
    if "competition" not in matches.columns:
        matches = matches.withColumn("competition", F.lit(""))
    if "match_id" not in matches.columns:
        matches = materialize(
            matches.withColumn("match_id", F.monotonically_increasing_id())
        )
    return matches


def read_for_parsing(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of large text values with enough partitions to use every core."""
    return ensure_parallelism(read_table(spark, data_dir, table_name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    max_files_per_trigger: int = 10_000,
) -> DataFrame:
    """Read a table as a stream that picks up new files as they appear."""
    path = get_table_path(data_dir, table_name)
    if is_file(spark, path):
        # The file source only accepts directories and globs, so convert a single file path to a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files_per_trigger, maxFileAge="36500d"
    )
    return reader.schema(TABLES[table_name]).parquet(path)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path``, creating its directory if needed, and read it back."""
    write_parquet(df, path, "overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def import_table(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite any ``read_parquet`` input with a uniform schema that any Spark job can read, and return the result.

    The source must not be modified, so neither directory may contain the other.
    """
    source_prefix, target_prefix = (
        qualify_path(spark, path) + "/" for path in (source, target)
    )
    if source_prefix.startswith(target_prefix) or target_prefix.startswith(
        source_prefix
    ):
        raise ValueError(f"The imported table needs a place apart from {source}")
    with session_settings(
        spark, {"spark.sql.files.openCostInBytes": str(FILE_OPEN_COST_BYTES)}
    ):
        return overwrite_table(read_parquet(spark, source), target)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)
