"""An append-only Parquet table that supports concurrent writers, coordinated only through its path."""

import uuid
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.functions.columns import complex_literal
from touchline.scaling.scratch import ScratchTable
from touchline.sources.commit_log import CommitLog
from touchline.sources.files import exists, limit_listing_parallelism, rename
from touchline.sources.tables import empty_table

# monotonically_increasing_id stores the row number in this many low bits and the partition id in the upper bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class AppendTable:
    """A table where each append is written to a hidden subfolder and committed by renaming it.

    Appends are atomic and existing files are never modified. A failed writer leaves behind only an unused id range
    and a ``_writing-*`` folder, which can be cleaned up.
    """

    spark: SparkSession
    path: str

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read all rows. With a ``schema``, a missing table reads as empty; without one, file schemas are merged."""
        if schema and not exists(self.spark, self.path):
            return empty_table(self.spark, schema)
        with limit_listing_parallelism(self.spark):
            return self.spark.read.load(
                self.path, "parquet", schema, recursiveFileLookup=True, mergeSchema=True
            )

    def append(self, rows: DataFrame) -> None:
        """Append rows atomically, without assigning ids."""
        append_id = uuid.uuid4().hex
        rows.write.parquet(f"{self.path}/_writing-{append_id}")
        # Use a Hive-style partition name so that other Parquet readers discover the files too.
        rename(
            self.spark,
            f"{self.path}/_writing-{append_id}",
            f"{self.path}/append={append_id}",
        )

    def append_numbered(self, rows: DataFrame, id_column: str) -> range:
        """Append rows with new consecutive ids and return the id range.

        The ids are positive, greater than all previously stored ids, and unique across writers.
        """
        # Materialize the rows before counting them, so that a task retry can't assign different ids.
        staged = ScratchTable(
            rows.withColumn(id_column, F.monotonically_increasing_id())
        )
        try:
            partition_id = F.shiftright(id_column, _ROW_BITS).cast("int")
            row_counts = dict(staged.rows.groupBy(partition_id).count().collect())
            if not row_counts:
                return range(0)
            ids = self._reserve(sum(row_counts.values()), id_column)
            offsets = list(
                accumulate(
                    (row_counts.get(i, 0) for i in range(max(row_counts))),
                    initial=ids.start,
                )
            )
            new_id = (
                complex_literal(offsets, "array<bigint>")[partition_id]
                + F.col(id_column) % 2**_ROW_BITS
            )
            self.append(staged.rows.withColumn(id_column, new_id))
            return ids
        finally:
            staged.discard()

    def _reserve(self, count: int, id_column: str) -> range:
        """Reserve the next ``count`` ids. Only the first reservation scans the table for existing ids."""
        log = CommitLog(self.spark, f"{self.path}/_reserved/{id_column}")

        def build_reservation(version: int) -> dict:
            if version:
                return {"last": log.read(version - 1)["last"] + count}
            max_id = (
                self.read(f"{id_column} bigint").select(F.max(id_column)).first()[0]
            )
            return {"last": max(max_id or 0, 0) + count}

        last_id = log.read(log.commit(build_reservation))["last"]
        return range(last_id - count + 1, last_id + 1)
