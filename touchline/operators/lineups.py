"""Lineup reports and features built from crawled match data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.fixtures import FIXTURE_KEY
from touchline.scaling.joins import lookup_join, split_duplicate_candidates
from touchline.scaling.look_back import LookBackSpec
from touchline.scaling.scratch import materialize

HAS_LINEUP = "size(home_lineup.goals) > 0 OR size(away_lineup.goals) > 0"

# Cumulative stats per team and player: output column -> expression summed over earlier lineup entries.
PLAYER_HISTORY_EXPRS = {
    "earlier_listings": "1",
    "earlier_goals": "player.goals",
    "earlier_yellow_cards": "int(player.yellow_card)",
    "earlier_red_cards": "int(player.red_card)",
}


def preview_lineups(records: DataFrame, max_players: int = 3) -> DataFrame:
    """Return the size and first ``max_players`` names of each non-empty lineup, for spot-checking a crawl."""
    sides_expr = "stack(2, 'home', home_team, home_lineup.name, 'guest', guest_team, away_lineup.name)"
    return (
        records.selectExpr("record_id", f"{sides_expr} AS (side, team, names)")
        .filter("size(names) > 0")
        .withColumns(
            {
                "players": F.size("names"),
                "first_names": F.slice("names", 1, max_players),
            }
        )
        .drop("names")
    )


def audit_lineup_goals(matches: DataFrame) -> DataFrame:
    """Return sides whose score differs from their lineup's goal total, e.g. due to an own goal or a parsing error."""
    sides_expr = """stack(2, 'home', home_team, score_home_team, home_lineup.goals,
                        'guest', guest_team, score_guest_team, away_lineup.goals)"""
    return (
        matches.selectExpr(
            "match_id", f"{sides_expr} AS (side, team, score, lineup_goals)"
        )
        .filter("size(lineup_goals) > 0")
        .withColumn(
            "lineup_goals",
            F.expr(
                "aggregate(lineup_goals, 0L, (total, goals) -> total + coalesce(goals, 0))"
            ),
        )
        .withColumn("unexplained", F.expr("score - lineup_goals"))
        .filter("unexplained != 0")
    )


def aggregate_player_season_totals(matches: DataFrame) -> DataFrame:
    """Deduplicate fixtures and aggregate listings, goals, cards and substitutions per player, team and season."""
    unique_matches, duplicate_candidates = split_duplicate_candidates(
        matches.filter("match_id IS NOT NULL"), FIXTURE_KEY
    )
    # Deduplicate via IDs to avoid shuffling lineups by fixture and to keep matches without lineups out of the join.
    latest_ids = duplicate_candidates.groupBy(*FIXTURE_KEY).agg(
        F.max("match_id").alias("match_id")
    )
    return (
        unique_matches.unionByName(
            duplicate_candidates.join(latest_ids, "match_id", "left_semi")
        )
        .filter(f"match_date IS NOT NULL AND ({HAS_LINEUP})")
        .selectExpr(
            "competition",
            "year(match_date) AS year",
            "stack(2, home_team, home_lineup, guest_team, away_lineup) AS (team, lineup)",
        )
        # Co-locate each team's lineups so partial aggregation reduces the rows shuffled by player.
        .hint("rebalance", "competition", "year", "team")
        .select("competition", "year", "team", F.inline("lineup"))
        .filter("team IS NOT NULL AND name IS NOT NULL")
        .groupBy("competition", "year", "team", "name")
        .agg(
            F.count("*").alias("listings"),
            F.expr("sum(coalesce(goals, 0)) AS goals"),
            F.count_if("yellow_card").alias("yellow_cards"),
            F.count_if("red_card").alias("red_cards"),
            F.expr(
                "count_if(substitution_status = 'substituted_in') AS substituted_in"
            ),
            F.expr(
                "count_if(substitution_status = 'substituted_out') AS substituted_out"
            ),
        )
    )


def compute_lineup_features(matches: DataFrame) -> DataFrame:
    """Compute features comparing each side's lineup with the team's strictly earlier lineups.

    Only sides with a match date, a team name and at least one named player are included.

    ``players`` counts distinct names, ``newcomers`` those absent from all earlier lineups, and ``kept_players`` those
    retained from the previous lineup (null if there is none). The ``PLAYER_HISTORY_EXPRS`` columns sum the current
    players' earlier lineup entries.
    """
    sides_expr = "stack(2, 'home', home_team, home_lineup, 'guest', guest_team, away_lineup) AS (side, team, lineup)"
    sides = materialize(
        matches.filter(f"match_date IS NOT NULL AND ({HAS_LINEUP})")
        .selectExpr("match_id", "match_date", sides_expr)
        .withColumn(
            "lineup", F.expr("filter(lineup, player -> player.name IS NOT NULL)")
        )
        .filter("team IS NOT NULL AND size(lineup) > 0")
        .withColumn("names", F.array_distinct("lineup.name"))
    )
    kickoff_key = ["team", "match_date"]

    # Deduplicate to one lineup per team and kickoff so the preceding row is always strictly earlier.
    kickoff_lineups = sides.groupBy(*kickoff_key).agg(
        F.expr("max_by(names, struct(match_id, side = 'guest')) AS closing")
    )
    previous_lineups = LookBackSpec(
        ["team"], ["match_date"], 1, previous={"latest": F.last("closing")}
    ).over(materialize(kickoff_lineups))
    retained_counts = lookup_join(
        sides, previous_lineups, kickoff_key, "inner"
    ).selectExpr(
        "match_id",
        "side",
        "team",
        "bigint(array_size(array_intersect(names, latest))) AS kept_players",
    )

    # Zero-valued probe rows sort before a player's entries at the same kickoff, so their running totals exclude it.
    entry_fields = ", ".join(
        f"{expr} AS own_{name}" for name, expr in PLAYER_HISTORY_EXPRS.items()
    )
    zero_fields = ", ".join(f"0 AS own_{name}" for name in PLAYER_HISTORY_EXPRS)
    probes_expr = f"transform(names, name -> struct(name AS name, false AS is_entry, {zero_fields}))"
    entries_expr = f"transform(lineup, player -> struct(player.name AS name, true AS is_entry, {entry_fields}))"
    player_events = sides.selectExpr(
        "match_id",
        "side",
        *kickoff_key,
        f"inline(concat({probes_expr}, {entries_expr}))",
    )
    totals = {name: F.col(f"own_{name}") for name in PLAYER_HISTORY_EXPRS}
    player_history = LookBackSpec(
        ["team", "name"], ["match_date", "is_entry", "match_id"], totals=totals
    ).over(player_events)
    return (
        player_history.filter("NOT is_entry")
        .unionByName(retained_counts, allowMissingColumns=True)
        .groupBy("match_id", "side", "team")
        .agg(
            F.count("name").alias("players"),
            F.expr("count_if(earlier_listings = 0) AS newcomers"),
            F.max("kept_players").alias("kept_players"),
            *(F.sum(name).alias(name) for name in PLAYER_HISTORY_EXPRS),
        )
    )
