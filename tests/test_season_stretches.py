"""Test that season rankings are computed in chunks with bounded memory use."""

import random

import pytest

from tests.support import build
from touchline.operators import season
from touchline.scaling import dominance, segments
from touchline.session import session_settings


@pytest.mark.parametrize("known_at_kickoff", [False, True])
def test_chunked_ranking_matches_full_season_with_bounded_chunk_size(
    spark, monkeypatch, known_at_kickoff
):
    rng = random.Random(0)
    teams = [None, *"ABCDEFGHIJK"]
    rows = []
    for match_id in range(900):
        kickoff = build.day(3 * rng.randrange(150)) if match_id % 90 else None
        score = (rng.randrange(2), rng.randrange(2)) if match_id % 7 else ()
        competition = "league" if match_id % 5 else "cup"
        rows.append(
            build.match(
                match_id,
                kickoff,
                *rng.choices(teams, k=2),
                *score,
                competition=competition,
            )
        )
    matches_df = build.table(spark, "match_history", rows)
    expected = sorted(
        season.compute_season_features(
            matches_df, known_at_kickoff=known_at_kickoff
        ).collect()
    )
    original_rank = season._rank_in_stretches

    def rank_with_size_limit(*args):
        for chunk in original_rank(*args):
            if len(chunk) > 50:
                raise MemoryError(f"{len(chunk)} matches were held at once")
            yield chunk

    monkeypatch.setattr(season, "_rank_in_stretches", rank_with_size_limit)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        assert (
            sorted(
                season.compute_season_features(
                    matches_df, known_at_kickoff=known_at_kickoff
                ).collect()
            )
            == expected
        )


@pytest.mark.parametrize("known_at_kickoff", [False, True])
def test_chunk_size_is_bounded_for_season_with_many_teams(
    spark, monkeypatch, known_at_kickoff
):
    rng = random.Random(0)
    teams = [None, *(f"Team {n}" for n in range(400))]
    rows = []
    for match_id in range(1500):
        score = (rng.randrange(2), rng.randrange(2)) if match_id % 7 else ()
        rows.append(
            build.match(
                match_id,
                build.day(rng.randrange(300)),
                *rng.choices(teams, k=2),
                *score,
            )
        )
    matches_df = build.table(spark, "match_history", rows)
    expected = sorted(
        season.compute_season_features(
            matches_df, known_at_kickoff=known_at_kickoff
        ).collect()
    )
    original_rank = season._rank_in_stretches

    def rank_with_size_limit(*args):
        for chunk in original_rank(*args):
            if len(chunk) > 80:
                raise MemoryError(f"{len(chunk)} matches were held at once")
            yield chunk

    monkeypatch.setattr(season, "_rank_in_stretches", rank_with_size_limit)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        assert (
            sorted(
                season.compute_season_features(
                    matches_df, known_at_kickoff=known_at_kickoff
                ).collect()
            )
            == expected
        )


@pytest.mark.parametrize(("teams", "is_divided"), [(1000, True), (20, False)])
def test_large_season_is_split_only_when_team_count_exceeds_limit(
    spark, monkeypatch, teams, is_divided
):
    rng = random.Random(0)
    team_names = [None, *(f"Team {n}" for n in range(teams))]
    rows = []
    for match_id in range(600):
        score = (rng.randrange(2), rng.randrange(2)) if match_id % 7 else ()
        rows.append(
            build.match(
                match_id,
                build.day(rng.randrange(100)),
                *rng.choices(team_names, k=2),
                *score,
            )
        )
    matches_df = build.table(spark, "match_history", rows)
    expected = sorted(season.compute_season_features(matches_df).collect())
    original_rank = season._rank_in_stretches
    rank_oversized = season._rank_oversized_seasons
    oversized_calls = []

    def rank_with_team_limit(totals, time_key, batches):
        batches = list(batches)
        task_teams = {
            team
            for batch in batches
            for side in ("home_team", "guest_team")
            for team in batch[side].to_pylist()
        }
        if len(task_teams) > 200:
            raise MemoryError(f"{len(task_teams)} teams were held at once")
        return original_rank(totals, time_key, iter(batches))

    monkeypatch.setattr(season, "HELD_TEAMS", 200, raising=False)
    monkeypatch.setattr(segments, "fits_one_task", lambda *_: False)
    monkeypatch.setattr(season, "_rank_in_stretches", rank_with_team_limit)
    monkeypatch.setattr(
        season,
        "_rank_oversized_seasons",
        lambda *args: oversized_calls.append(True) or rank_oversized(*args),
    )
    assert (
        sorted(season.compute_season_features(matches_df).collect()) == expected
        and any(oversized_calls) == is_divided
    )


def test_dominance_sum_group_size_is_bounded_for_highly_compressible_input(
    spark, monkeypatch
):
    points_df = spark.range(500_000).selectExpr(
        "id", "0 AS season", "id % 1000 AS level", "1 AS weight"
    )
    original_sum = dominance.earlier_and_lower

    def sum_with_size_limit(times, levels, weights):
        if len(times) > 250_000:
            raise MemoryError(f"{len(times)} points were held at once")
        return original_sum(times, levels, weights)

    monkeypatch.setattr(dominance, "earlier_and_lower", sum_with_size_limit)
    sums_df = dominance.compute_dominance_sums(
        points_df, ["season"], ["id"], ["level"], ["id"]
    )
    is_correct = "dominated = (id DIV 1000 + 1) * (id % 1000)"
    assert tuple(sums_df.selectExpr("count(*)", f"count_if({is_correct})").first()) == (
        500_000,
        500_000,
    )
