"""A deduplicated table of clean matches that keeps the latest version of each fixture."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.operators.cleaning import clean_matches
from touchline.operators.fixtures import FIXTURE_KEY, HAS_FIXTURE_KEY
from touchline.scaling.joins import BloomFilter, split_duplicate_candidates
from touchline.schemas import MATCH_HISTORY
from touchline.sources.keyed_table import KeyedTable

# Matches compress far worse than in the source when stored in small row groups and sorted by hash.
EXPANSION = 5

_MATCH_FIELDS = MATCH_HISTORY.fields[1:]
_FIXTURES_SCHEMA = (
    StructType([*_MATCH_FIELDS]).add("source_id", "long").add("action", "string")
)
_QUARANTINE_SCHEMA = (
    StructType([*_MATCH_FIELDS]).add("source_id", "long").add("origin", "string")
)


@dataclass(frozen=True)
class FixtureTable:
    """The fixtures stored under ``folder``, plus a quarantine table for rows with an incomplete fixture key.

    A fixture's latest version has the greatest ``scraped_at``. On ties, merged crawl records take precedence over
    the initial load, then the higher ``source_id`` wins. ``action`` records how a row was written: ``kept`` from
    the initial load, or ``inserted`` or ``updated`` by a merge.
    """

    spark: SparkSession
    folder: str

    @property
    def fixtures(self) -> KeyedTable:
        """The table with one row per fixture."""
        return KeyedTable(
            self.spark,
            f"{self.folder}/fixtures",
            FIXTURE_KEY,
            _FIXTURES_SCHEMA,
            expansion=EXPANSION,
        )

    @property
    def quarantine(self) -> KeyedTable:
        """The table of quarantined rows, keyed by ``origin`` and ``source_id``."""
        return KeyedTable(
            self.spark,
            f"{self.folder}/quarantine",
            ["origin", "source_id"],
            _QUARANTINE_SCHEMA,
        )

    def load(self, matches: DataFrame) -> None:
        """Initialize the table from clean matches. Does nothing if the table is already initialized."""
        if self.fixtures.is_new():
            versions = self._latest_versions(
                matches.withColumnRenamed("match_id", "source_id"), "load"
            )
            self.fixtures.upsert(
                versions.withColumn("action", F.lit("kept")).select(
                    *_FIXTURES_SCHEMA.names
                )
            )

    def merge(self, records: DataFrame) -> None:
        """Clean raw records and upsert those that are new or supersede the stored version. Idempotent."""
        incoming = self._latest_versions(
            clean_matches(records).withColumnRenamed("record_id", "source_id"), "crawl"
        )
        key_hash = F.xxhash64(*FIXTURE_KEY)
        _, candidates = BloomFilter(records, key_hash).separate(
            self.fixtures.read(around=records), key_hash
        )
        stored_versions = candidates.selectExpr(
            *FIXTURE_KEY,
            "struct(scraped_at, action != 'kept' AS merged, source_id) AS stored_version",
        )
        upserts = (
            incoming.join(stored_versions, list(FIXTURE_KEY), "left")
            .filter(
                "stored_version IS NULL OR struct(scraped_at, true AS merged, source_id) > stored_version"
            )
            .withColumn(
                "action", F.expr("IF(stored_version IS NULL, 'inserted', 'updated')")
            )
        )
        self.fixtures.upsert(upserts.select(*_FIXTURES_SCHEMA.names))

    def _latest_versions(self, matches: DataFrame, origin: str) -> DataFrame:
        """Quarantine rows with an incomplete key and return the latest remaining row for each fixture."""
        invalid_rows = matches.filter(f"NOT ({HAS_FIXTURE_KEY})").withColumn(
            "origin", F.lit(origin)
        )
        self.quarantine.upsert(invalid_rows.select(*_QUARANTINE_SCHEMA.names))
        unique_rows, duplicate_candidates = split_duplicate_candidates(
            matches.filter(HAS_FIXTURE_KEY), FIXTURE_KEY
        )
        # Spark also applies this window limit before the shuffle, so even a hot key shuffles only one row per task.
        latest_first = Window.partitionBy(*FIXTURE_KEY).orderBy(
            F.desc_nulls_last("scraped_at"), F.desc("source_id")
        )
        ranked = duplicate_candidates.withColumn(
            "age", F.row_number().over(latest_first)
        )
        return unique_rows.unionByName(ranked.filter("age = 1").drop("age"))
