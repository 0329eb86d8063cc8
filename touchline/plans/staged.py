"""Run ingestion, cleaning and feature engineering as one pipeline, optionally skipping completed stages."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.cleaning import clean_matches
from touchline.plans.features import build_feature_table
from touchline.plans.ingest import ingest_crawl
from touchline.reporting import report, warn
from touchline.schemas import RAW_RECORD
from touchline.sources.match_store import CARD_KEY, read_store
from touchline.sources.tables import overwrite_table

# Kickoff ties are broken by fetch and card order. Imported records have neither, so they fall back to record_id.
STORED_MATCH_KEY = (*CARD_KEY, "record_id")


class StageFailedError(RuntimeError):
    """Raised when a pipeline stage fails. The outputs of earlier stages remain intact."""


@dataclass(frozen=True)
class StagePaths:
    """Output paths for the three pipeline stages."""

    store: str
    clean: str
    features: str

    @classmethod
    def under(cls, base_dir: str) -> "StagePaths":
        """Return the default output paths under ``base_dir``."""
        return cls(
            f"{base_dir}/match_store",
            f"{base_dir}/matches.parquet",
            f"{base_dir}/matches_features.parquet",
        )


def load_cleaned_records(spark: SparkSession, store_path: str) -> DataFrame:
    """Read and clean all records in a match store."""
    return clean_matches(
        read_store(spark, store_path).select(
            *STORED_MATCH_KEY, "competition", *RAW_RECORD.names
        )
    )


def run_stages(
    spark: SparkSession,
    crawl_dir: str,
    paths: StagePaths,
    skip_ingest: bool = False,
    skip_cleaning: bool = False,
    skip_features: bool = False,
) -> DataFrame | None:
    """Run the enabled stages in order, each reading the previous stage's stored output.

    Returns the feature table if this run built it. An empty store ends the run with a warning.
    """
    if not skip_ingest:
        with _wrap_stage_errors("ingest"):
            ingest_crawl(spark, crawl_dir, paths.store)
    if not skip_cleaning:
        with _wrap_stage_errors("cleaning"):
            matches = load_cleaned_records(spark, paths.store)
            if matches.isEmpty():
                warn(
                    f"The match store {paths.store} is empty; no clean table was written"
                )
                return None
            overwrite_table(matches, paths.clean)
    if skip_features:
        return None
    with _wrap_stage_errors("features"):
        return build_feature_table(
            spark, paths.clean, paths.features, id_columns=STORED_MATCH_KEY
        )


@contextmanager
def _wrap_stage_errors(name: str) -> Iterator[None]:
    report(f"Starting the {name} stage")
    try:
        yield
    except Exception as error:
        raise StageFailedError(f"The {name} stage failed: {error}") from error
