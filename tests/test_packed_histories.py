"""Tests that packing match histories reduces shuffle size and is lossless."""

import pytest

from tests.support import build
from tests.support.plans import collect_shuffle_metrics
from touchline.operators import sequences
from touchline.operators.features import build_complete_features
from touchline.scaling.scratch import materialize


@pytest.mark.parametrize(
    ("kind", "odd"), [("bigint", -(2**63)), ("double", 0.5), ("double", float("inf"))]
)
def test_packing_preserves_values_and_order_for_scores_of_any_size(spark, kind, odd):
    goals = [0, 63, 64, -63, -64, 2**40, None, 1, odd, 2]
    matches = spark.createDataFrame(
        [
            (n, build.day(n), "A", "B", home_goals and str(home_goals), 3, "home")
            for n, home_goals in enumerate([*goals, 0])
        ],
        "match_id long, match_date timestamp_ntz, home_team string, guest_team string, goals string, "
        "score_guest_team long, winning_team string",
    ).selectExpr("*", f"{kind}(goals) AS score_home_team")
    x = sequences.build_match_sequences(matches).filter("match_id = 10").first().x
    assert x == [[home_goals, 3, 1] for home_goals in goals[::-1]] + [
        [3, home_goals, 0] for home_goals in goals[::-1]
    ]


def test_enriched_sequences_shuffle_fewer_bytes_than_unpacked_histories(spark):
    matches = [
        build.match(n, build.day(n), f"T{n % 3}", f"T{3 + n % 4}", n % 3, 1)
        for n in range(200)
    ]
    features = materialize(
        build_complete_features(build.table(spark, "match_history", matches))
    )
    requests = features.selectExpr(
        "match_id AS request_id", "home_team", "guest_team", "match_date"
    )
    unpacked_bytes = (
        features.count()
        * 2
        * sequences.SEQUENCE_LENGTH
        * len(sequences.ENRICHED_MATCH_FEATURES)
        * 8
    )
    for sequences_df in (
        sequences.build_enriched_sequences(features),
        sequences.build_enriched_request_sequences(requests, features),
    ):
        assert (
            max(collect_shuffle_metrics(sequences_df, "dataSize"))
            < 0.6 * unpacked_bytes
        )
