"""Tests that derived features are computed after the last shuffle and that stored samples are compressed."""

import pyarrow.parquet as pq

from tests.support import build
from tests.support.plans import collect_shuffle_metrics
from touchline.models import sequence
from touchline.operators.features import build_complete_features

MATCHES = [
    build.match(n, build.day(n), f"T{n % 3}", f"T{3 + n % 4}", n % 3, 1)
    for n in range(200)
]


def test_shuffles_season_totals_instead_of_derived_features(spark):
    features = build_complete_features(build.table(spark, "match_history", MATCHES))
    sizes, row_counts = (
        collect_shuffle_metrics(features, metric)
        for metric in ("dataSize", "shuffleRecordsWritten")
    )
    assert max(size / count for size, count in zip(sizes, row_counts)) <= 20 * 8


def test_samples_are_stored_with_zstd_compression(spark):
    samples_df = sequence.ENRICHED_OUTCOME.samples(
        build_complete_features(build.table(spark, "match_history", MATCHES))
    ).rows
    footers = [
        footer
        for footer in map(pq.read_metadata, samples_df.inputFiles())
        if footer.num_rows
    ]
    assert {footer.row_group(0).column(1).compression for footer in footers} == {"ZSTD"}
