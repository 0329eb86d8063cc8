"""The match store: an append-only Parquet table of raw records that supports concurrent crawls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.dates import format_iso
from touchline.schemas import FETCH_SUMMARY, MATCH_STORE, RAW_MATCHES
from touchline.sources.append_table import AppendTable
from touchline.sources.files import exists

CARD_KEY = ("page_id", "card_index")
# Page ids restart at 1 in each crawl folder, so the store's key also needs the URL and timestamp to identify a fetch.
STORED_CARD_KEY = ("data_source", "scraped_at", *CARD_KEY)

# The leading underscore hides this folder from readers of the store.
_INGESTED_FETCHES_PATH = "_ingested/fetches"


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read all stored records, or return an empty DataFrame if the store doesn't exist yet."""
    return AppendTable(spark, path).read(MATCH_STORE)


def create_store(records_df: DataFrame, path: str) -> None:
    """Create a store from raw records that already have ids. Fails if ``path`` already exists."""
    if exists(records_df.sparkSession, path):
        raise FileExistsError(f"{path} already exists")
    AppendTable(records_df.sparkSession, path).append(
        records_df.select(*RAW_MATCHES.names)
    )


def store_records(
    records_df: DataFrame, path: str, id_column: str = "record_id"
) -> range:
    """Atomically append records of any schema, assigning new ids and setting ``date_added`` to the local time.

    Records are not deduplicated or merged. Concurrent appends are safe. Returns the assigned ids.
    """
    timestamped_df = records_df.withColumn("date_added", format_iso(F.localtimestamp()))
    return AppendTable(records_df.sparkSession, path).append_numbered(
        timestamped_df, id_column
    )


def append_records(records_df: DataFrame, path: str, scraped_since: str = "") -> None:
    """Append crawled cards with :func:`store_records`, skipping those stored before this call started.

    This makes an interrupted ingest safe to retry. The same match from another fetch is a new record. If no input
    record is older than some time, pass it as ``scraped_since`` to skip earlier crawls' files during deduplication.
    """
    existing_df = read_store(records_df.sparkSession, path).filter(
        F.col("scraped_at") >= scraped_since
    )
    new_df = records_df.join(existing_df, list(STORED_CARD_KEY), "left_anti")
    store_records(
        new_df.select(
            *(
                name
                for name in MATCH_STORE.names
                if name not in ("record_id", "date_added")
            )
        ),
        path,
    )


def read_ingested_fetches(spark: SparkSession, path: str) -> DataFrame:
    """Read the fetches that are fully ingested into the store and don't need to be parsed again."""
    return AppendTable(spark, f"{path}/{_INGESTED_FETCHES_PATH}").read(FETCH_SUMMARY)


def mark_ingested(fetches_df: DataFrame, path: str) -> None:
    """Record fetches for :func:`read_ingested_fetches`. Call this only after their cards have been appended."""
    AppendTable(fetches_df.sparkSession, f"{path}/{_INGESTED_FETCHES_PATH}").append(
        fetches_df.select(*FETCH_SUMMARY.names)
    )
