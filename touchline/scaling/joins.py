"""Scalable joins: lookup joins on skewed keys and one-to-one joins between large tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 64 * 2**20
# Per-row overhead in a broadcast hash table, excluding the row's values.
_ROW_OVERHEAD_BYTES = 48
# Maximum number of 64-bit words in a Bloom filter.
FILTER_WORDS = 2**19


def lookup_join(
    rows: DataFrame, table: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, using null-safe equality.

    A plain join would reuse the partitioning of the aggregation that usually produces ``table``, and adaptive query
    execution can't split the partitions of such a join. The null-safe condition forces a separate exchange for
    the table, where Spark measures its size and then either broadcasts it or splits the skewed keys of ``rows``.
    """
    aliases = {name: f"_wanted_{name}" for name in key}
    join_condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def shuffle_join(
    rows: DataFrame, right_df: DataFrame, key: str = "match_id", how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both grow with the data and have at most one row per key.

    The hint prevents a broadcast: Spark estimates the size of computed columns from their compressed source
    files, so it greatly underestimates such tables.
    """
    return rows.hint("merge").join(right_df, key, how)


def fits_broadcast(table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Scan ``table`` to check whether its uncompressed size is small enough to broadcast."""
    size_bytes = table.select(
        F.sum(F.octet_length(F.to_json(F.struct("*"))) + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    return (size_bytes or 0) <= max_bytes


def broadcast_if_small(
    table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``table`` if it :func:`fits_broadcast`; otherwise leave it for a shuffle join."""
    return F.broadcast(table) if fits_broadcast(table, max_bytes) else table


class BloomFilter:
    """A Bloom filter over the keys of ``rows``, small enough to broadcast regardless of the number of keys.

    It prefilters another table so most rows skip the join's shuffle. An exact join must follow to drop false positives.
    """

    def __init__(self, rows: DataFrame, key_hash: Column):
        bits = F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("long"), _bit_index(key_hash))
        )
        self._words = rows.groupBy(_word(key_hash).alias("_word")).agg(
            bits.alias("_bits")
        )

    def separate(
        self, rows: DataFrame, *key_hashes: Column
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into definite non-matches and possible matches on any of ``key_hashes``."""
        flagged_df = rows.withColumn("_hit", F.lit(False))
        for key_hash in key_hashes:
            is_set = F.bit_get(F.coalesce("_bits", F.lit(0)), _bit_index(key_hash)) == 1
            flagged_df = flagged_df.join(
                F.broadcast(self._words), _word(key_hash) == F.col("_word"), "left"
            )
            flagged_df = flagged_df.withColumn("_hit", F.col("_hit") | is_set).drop(
                "_word", "_bits"
            )
        return flagged_df.filter("NOT _hit").drop("_hit"), flagged_df.filter(
            "_hit"
        ).drop("_hit")


def split_duplicate_candidates(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those with a unique key and possible duplicates. Only key hashes are shuffled."""
    key_hash = F.xxhash64(*key)
    duplicate_hashes_df = (
        rows.groupBy(key_hash.alias("_hash")).count().filter("count > 1")
    )
    return BloomFilter(duplicate_hashes_df, F.col("_hash")).separate(rows, key_hash)


def _word(key_hash: Column) -> Column:
    return F.shiftrightunsigned(key_hash, 6) % FILTER_WORDS


def _bit_index(key_hash: Column) -> Column:
    return key_hash.bitwiseAND(63).cast("int")
