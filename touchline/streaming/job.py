"""Shared table storage, checkpointing and trigger configuration for streaming jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from touchline.scaling.scratch import scratch_scope
from touchline.sources.keyed_table import KeyedTable


class StreamJob:
    """Manage a streaming job's queries. Restarting with the same ``folder`` resumes from its checkpoints.

    With an ``interval`` such as ``"1 minute"``, queries run until stopped. Without one, they process all
    available data and terminate. Writes are versioned by batch ID, so a micro-batch replayed after
    a failure is stored exactly once, with no lost or duplicate rows.

    The jobs set no watermarks, because results may arrive months late and must not be dropped.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark, self.folder = spark, folder
        self.queries: list[StreamingQuery] = []
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    def path(self, name: str) -> str:
        """Return the path to one of the job's tables or models."""
        return f"{self.folder}/{name}"

    def table(
        self,
        name: str,
        key_columns: Sequence[str],
        schema: StructType,
        bucket_by: Sequence[str] = (),
    ) -> KeyedTable:
        """Return the job's keyed table with the given name."""
        return KeyedTable(self.spark, self.path(name), key_columns, schema, bucket_by)

    def fixed_table(
        self,
        df: DataFrame,
        name: str,
        key_columns: Sequence[str],
        bucket_by: Sequence[str] = (),
    ) -> KeyedTable:
        """Return a bucketed snapshot of ``df``, written on the first run, so batches read only the buckets they need."""
        table = self.table(name, key_columns, df.schema, bucket_by)
        if table.is_new():
            table.upsert(df)
        return table

    def append(self, df: DataFrame, name: str) -> str:
        """Start appending a stream to a Parquet table, and return the table's path."""
        self._start(
            df.writeStream.format("parquet").option("path", self.path(name)), name
        )
        return self.path(name)

    def upsert(
        self, df: DataFrame, name: str, key_columns: Sequence[str]
    ) -> KeyedTable:
        """Start upserting a streaming aggregation's updated rows into a keyed table."""
        table = self.table(name, key_columns, df.schema)
        self.for_each_batch(df, name, table.upsert, mode="update")
        return table

    def for_each_batch(
        self,
        df: DataFrame,
        name: str,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Start a query that passes each micro-batch and its ID to ``process_batch``, which must be idempotent."""

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch_df, batch_id)

        self._start(
            df.writeStream.outputMode(mode).foreachBatch(process_with_cleanup), name
        )

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        active_queries = self.queries
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries:
            query.stop()

    def _start(self, writer: DataStreamWriter, name: str) -> None:
        checkpoint_path = self.path(f"checkpoints/{name}")
        self.queries.append(
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**self._trigger)
            .start()
        )
