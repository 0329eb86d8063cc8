"""Upserts on plain Parquet, at a cost proportional to the number of affected keys."""

import json
import uuid
from collections import deque
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from touchline.functions.columns import named
from touchline.scaling.joins import BloomFilter, split_duplicate_candidates
from touchline.scaling.segments import IN_MEMORY_INPUT_BYTES, max_file_source_bytes
from touchline.session import write_parquet
from touchline.sources.buckets import BUCKET_COLUMN, MAX_BUCKETS, BucketIndex
from touchline.sources.files import (
    resolve_hadoop_path,
    list_names,
    limit_listing_parallelism,
    write_text_atomically,
    read_text,
    get_subfolder_sizes,
)
from touchline.sources.tables import empty_table

NUM_BUCKETS_CONF_KEY = "spark.touchline.tableBuckets"
# Maximum number of hashes to collect and push down as a scan predicate. Above this, whole buckets are read.
MAX_PUSHED_HASHES = 10_000
# False positive probability of a row group's Bloom filter, per hash lookup.
BLOOM_FILTER_FPP = 1e-5

_HASH_COLUMN = "_bucket_hash"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per non-null ``key``, stored in hash buckets that are read and compacted independently.

    An upsert writes only the incoming rows to a new folder, then commits a small index listing each bucket's folders.
    Readers resolve files through the index, so a failed job leaves the table unchanged and replaying a version is a
    no-op. A bucket with more than ``max_changes`` change folders is compacted into a single folder.

    Rows are bucketed by the key, or by the SQL expressions ``bucket_by``, which must never change for a key. The
    initial bucket count is ``spark.touchline.tableBuckets``, defaulting to the number of shuffle partitions. A bucket
    that exceeds ``bucket_bytes`` is split. Within a bucket, rows are sorted by hash and stored in Parquet row groups
    of ``group_rows`` rows, each with a Bloom filter. A batch therefore decodes about one row group per key and folder,
    regardless of table size.

    A large initial load would trigger an immediate split. To start with enough buckets instead, set ``expansion`` to
    the approximate ratio of table size to source file size.

    Only one writer at a time is supported. An instance deletes the files it wrote once none of its last
    ``kept_versions`` versions references them. Files from earlier runs can be cleaned up if the latest index doesn't
    reference them.
    """

    spark: SparkSession
    path: str
    key: Sequence[str]
    schema: StructType | None = None
    bucket_by: Sequence[str] = ()
    max_changes: int = 16
    bucket_bytes: int = 16 * 2**20
    group_rows: int = 1_024
    kept_versions: int = 100
    expansion: int = 0
    # The retained versions, and the last version that references each index file and folder written by this instance.
    _recent: deque[int] = field(
        default_factory=deque, init=False, compare=False, repr=False
    )
    _made: dict[str, int] = field(
        default_factory=dict, init=False, compare=False, repr=False
    )

    def read(
        self, before: int | None = None, around: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the latest snapshot ``before`` a version.

        With ``around``, return only the rows whose bucket hash matches one of its rows. If it has more than
        ``MAX_PUSHED_HASHES`` distinct hashes, return all rows in the matching buckets.
        """
        index = self._index(before)
        if index is None:
            if self.schema is None:
                raise FileNotFoundError(f"There is no table at {self.path}")
            return empty_table(self.spark, self.schema)
        if around is None:
            return self._read_buckets(index, index.folders)
        lookup_df = self._placed(
            _cast_numeric_columns(around, StructType.fromJson(index.schema)), index
        )
        hashes_df = lookup_df.select(_HASH_COLUMN, BUCKET_COLUMN).distinct()
        if (
            index.stores_hashes
            and len(bucket_by_hash := dict(hashes_df.take(MAX_PUSHED_HASHES + 1)))
            <= MAX_PUSHED_HASHES
        ):
            bucket_ids, condition = (
                set(bucket_by_hash.values()),
                f"{_HASH_COLUMN} IN ({', '.join(f'{hash_value}L' for hash_value in bucket_by_hash)})",
            )
        else:
            bucket_ids, condition = [
                bucket_id
                for (bucket_id,) in lookup_df.select(BUCKET_COLUMN).distinct().collect()
            ], "true"
        return self._read_buckets(
            index,
            (f"{BUCKET_COLUMN}={bucket_id}" for bucket_id in bucket_ids),
            condition,
        )

    def is_new(self) -> bool:
        """Return whether the table has no committed versions."""
        return not self._versions()

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert or replace ``rows``, which must have unique keys, and commit as ``version`` (default: the next)."""
        versions = self._versions()
        if version in versions:
            # Streaming state only advances if the micro-batch is evaluated.
            rows.write.format("noop").mode("append").save()
            return
        version = max(versions, default=-1) + 1 if version is None else version
        index = self._index(version) or self._first_index(rows)
        self._write(rows, index, version, "changes")
        self._compact_and_split(index, version)
        write_text_atomically(
            self.spark,
            f"{self.path}/{_get_index_path(version)}",
            json.dumps(vars(index)),
        )
        self._expire(index, version)

    def _write(
        self, rows: DataFrame, index: BucketIndex, version: int, kind: str
    ) -> None:
        """Write rows to a new folder and register it in the index for each bucket that received rows."""
        folder = f"{version:012d}-{kind}-{uuid.uuid4().hex[:8]}"
        bucketed_df = self._placed(rows, index).hint("rebalance", BUCKET_COLUMN)
        sorted_df = bucketed_df.sortWithinPartitions(BUCKET_COLUMN, _HASH_COLUMN)
        write_options = {
            "parquet.block.row.count.limit": self.group_rows,
            f"parquet.bloom.filter.expected.ndv#{_HASH_COLUMN}": self.group_rows,
            f"parquet.bloom.filter.fpp#{_HASH_COLUMN}": BLOOM_FILTER_FPP,
        }
        write_parquet(
            sorted_df,
            f"{self.path}/{folder}",
            partition_by=[BUCKET_COLUMN],
            **write_options,
        )
        self._made[folder] = version
        for bucket, size in get_subfolder_sizes(
            self.spark, f"{self.path}/{folder}"
        ).items():
            index.add(bucket, folder, size)

    def _compact_and_split(self, index: BucketIndex, version: int) -> None:
        oversized = index.oversized(self.bucket_bytes)
        fragmented = (
            bucket
            for bucket, folders in index.folders.items()
            if len(folders) > 1 + self.max_changes
        )
        if buckets_to_rewrite := sorted({*oversized, *fragmented}):
            current_df = self._read_buckets(index, buckets_to_rewrite)
            for bucket, factor in oversized.items():
                index.divide(bucket, factor)
            for bucket in buckets_to_rewrite:
                index.forget(bucket)
            self._write(current_df, index, version, "snapshot")
            # Rows with the same hash can't be split across buckets, so some buckets may remain oversized.
            index.settled |= {
                bucket: index.sizes[bucket]
                for bucket in index.oversized(self.bucket_bytes)
            }

    def _expire(self, index: BucketIndex, version: int) -> None:
        referenced = self._made.keys() & {
            folder for folders in index.folders.values() for folder in folders
        }
        self._made.update(
            dict.fromkeys([_get_index_path(version), *referenced], version)
        )
        self._recent.append(version)
        # Retain at least two versions, because a replayed batch reads the previous one.
        if len(self._recent) > max(self.kept_versions, 2):
            self._recent.popleft()
        for name in [
            name
            for name, last_version in self._made.items()
            if last_version < self._recent[0]
        ]:
            file_system, expired_path = resolve_hadoop_path(
                self.spark, f"{self.path}/{name}"
            )
            file_system.delete(expired_path, True)
            del self._made[name]

    def _read_buckets(
        self, index: BucketIndex, buckets: Iterable[str], condition: str = "true"
    ) -> DataFrame:
        schema = self.schema or StructType.fromJson(index.schema)
        storage_schema = StructType([*schema]).add(_HASH_COLUMN, "long")

        def scan(paths: list[str]) -> DataFrame:
            with limit_listing_parallelism(self.spark):
                df = self.spark.read.load(
                    paths, "parquet", storage_schema, recursiveFileLookup=True
                )
            return df.filter(condition).drop(_HASH_COLUMN)

        base_paths, change_paths = [], []
        for bucket in buckets:
            paths = [
                f"{self.path}/{folder}/{bucket}"
                for folder in index.folders.get(bucket, [])
            ]
            base_paths += paths[:1]
            change_paths += paths[1:]
        if not change_paths:
            return scan(base_paths) if base_paths else empty_table(self.spark, schema)
        base_df = scan(base_paths)
        changes_df = scan(change_paths).withColumn(
            "_file", F.col("_metadata.file_path")
        )
        if (
            condition != "true"
            or max_file_source_bytes(base_df) <= IN_MEMORY_INPUT_BYTES
        ):
            latest_df = self._latest(changes_df)
            return latest_df.unionByName(
                base_df.join(latest_df, list(self.key), "left_anti")
            )
        # For a large table, shuffle only the rows whose keys may have been written more than once.
        key_hash = F.xxhash64(*self.key)
        unique_df, maybe_duplicate_df = split_duplicate_candidates(changes_df, self.key)
        unmatched_df, maybe_updated_df = BloomFilter(changes_df, key_hash).separate(
            base_df, key_hash
        )
        unchanged_df = unmatched_df.unionByName(
            maybe_updated_df.join(changes_df, list(self.key), "left_anti")
        )
        return (
            unique_df.drop("_file")
            .unionByName(self._latest(maybe_duplicate_df))
            .unionByName(unchanged_df)
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        # Folder names start with their version, so the path that sorts last holds a key's latest row.
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("_file"))
        )
        return (
            changes_df.withColumn("_age", row_number)
            .filter("_age = 1")
            .drop("_file", "_age")
        )

    def _placed(self, rows: DataFrame, index: BucketIndex) -> DataFrame:
        hashed_df = rows.withColumn(
            _HASH_COLUMN, F.expr(f"xxhash64({', '.join(self.bucket_by or self.key)})")
        )
        return hashed_df.withColumn(BUCKET_COLUMN, index.bucket(_HASH_COLUMN))

    def _first_index(self, rows: DataFrame) -> BucketIndex:
        estimated_buckets = self.expansion and min(
            self.expansion * max_file_source_bytes(rows) // self.bucket_bytes,
            MAX_BUCKETS,
        )
        default_buckets = max(
            estimated_buckets, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )
        num_buckets = self.spark.conf.get(NUM_BUCKETS_CONF_KEY, None) or default_buckets
        return BucketIndex(
            int(num_buckets), rows.schema.jsonValue(), stores_hashes=True
        )

    def _index(self, before: int | None) -> BucketIndex | None:
        versions = [
            version
            for version in self._versions()
            if before is None or version < before
        ]
        if not versions:
            return None
        return BucketIndex(
            **json.loads(
                read_text(self.spark, f"{self.path}/{_get_index_path(max(versions))}")
            )
        )

    def _versions(self) -> list[int]:
        return [
            int(name[1:].removesuffix(".json"))
            for name in list_names(self.spark, f"{self.path}/_index", "v")
        ]


def _cast_numeric_columns(rows: DataFrame, schema: StructType) -> DataFrame:
    """Cast numeric columns to the table's types, because equal values of different widths hash differently."""
    source_types, target_types = (
        {
            column.name: column.dataType
            for column in columns
            if isinstance(column.dataType, NumericType)
        }
        for columns in (rows.schema, schema)
    )
    return rows.withColumns(
        {
            name: named(name).try_cast(target_types[name])
            for name in source_types.keys() & target_types
        }
    )


def _get_index_path(version: int) -> str:
    return f"_index/v{version}.json"
