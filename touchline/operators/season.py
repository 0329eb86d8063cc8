"""Pre-match season standings for both teams: league position, goals and win/draw/loss record.

Rather than building a league table per match, each counted match emits two events per team: one retracts its old
standing (weight -1) and one adds its new standing (+1). A position is the net weight of all earlier events ranked
above the team's own standing, so the cost is independent of the number of teams in the season. Seasons are defined
in :mod:`touchline.operators.league`.

Matches with the same kickoff are ordered by id, so by default results that were unknown at kickoff can leak into
a match's features. With ``known_at_kickoff``, only matches with a strictly earlier kickoff are included.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.league import (
    CALENDAR_YEAR,
    COUNTS_FOR_TABLE_CONDITION,
    FIRST_APPEARANCE_EXPR,
    SEASON_KEY,
    TABLE_SORT_COLUMNS,
    table_sort_exprs,
)
from touchline.operators.sides import (
    DRAW,
    LOSS,
    MATCH_ORDER,
    SIDES,
    WIN,
    own_feature,
    to_matches,
    to_sides,
)
from touchline.scaling.dominance import compute_dominance_sums, earlier_and_lower
from touchline.scaling.groups import (
    align_batches_to_groups,
    dense_ranks,
    encode_sort_keys,
)
from touchline.scaling.joins import shuffle_join
from touchline.scaling.look_back import LookBackSpec
from touchline.scaling.segments import Segments, SkewEstimate, measure_skew

RESULTS = ("wins", "draws", "losses")
RECORD_STATS = tuple(f"{result}_so_far" for result in RESULTS)
SEASON_STATS = (
    *("current_position", "goals_scored", "goals_conceded", "goal_difference"),
    *RECORD_STATS,
    *(f"{result}_pct_so_far" for result in RESULTS),
)

# Difference features: the home team's stat minus the guest team's.
STANDING_DIFFS = {
    "home_team_position_difference": "current_position",
    "home_team_goal_scored_difference": "goals_scored",
    "home_team_goal_conceded_difference": "goals_conceded",
}
RECORD_DIFFS = {f"{result}_difference": f"{result}_so_far" for result in RESULTS}

# Buffer at least one match per this many teams in the carried-over standings, to amortize the cost of ranking them.
TEAMS_PER_MATCH = 8
# An unsegmented season's standings are held in Python memory, so seasons above roughly this many teams are segmented.
HELD_TEAMS = 250_000

_TABLE_TOTALS = ("played", "earned", "scored", "conceded")


@dataclass(frozen=True)
class _StandingsState:
    """Running standings: ``teams`` by season and name, first-appearance ranks (``debuts``), and one row per total."""

    teams: pa.Table
    debuts: np.ndarray
    totals: np.ndarray


def compute_season_positions(
    matches: DataFrame, year: str = CALENDAR_YEAR, known_at_kickoff: bool = False
) -> DataFrame:
    """Compute both teams' league position and goals from all earlier matches of the season.

    A team without a counted match, and both teams of an undated match, get a null position and zero goals.
    """
    totals = _compute_ranked_totals(
        _add_season_columns(matches, year),
        _TABLE_TOTALS,
        _get_order_columns(known_at_kickoff),
    )
    return totals.selectExpr("match_id", *_standing_feature_exprs())


def compute_season_record(
    matches: DataFrame, year: str = CALENDAR_YEAR, known_at_kickoff: bool = False
) -> DataFrame:
    """Compute both teams' wins, draws and losses earlier in the season, as counts, ratios and differences."""
    sides = _compute_running_totals(
        _add_season_columns(matches, year),
        RECORD_STATS,
        _get_order_columns(known_at_kickoff),
    )
    return to_matches(sides, RECORD_STATS).selectExpr(
        "match_id", *_record_feature_exprs()
    )


def compute_season_features(
    matches: DataFrame, year: str = CALENDAR_YEAR, known_at_kickoff: bool = False
) -> DataFrame:
    """Compute the columns of :func:`compute_season_positions` and :func:`compute_season_record` in one pass."""
    totals = _compute_ranked_totals(
        _add_season_columns(matches, year),
        (*_TABLE_TOTALS, *RECORD_STATS),
        _get_order_columns(known_at_kickoff),
    )
    # Repartition by the downstream join key first: the totals are cheaper to shuffle than the derived features.
    return totals.repartition("match_id").selectExpr(
        "match_id", *_standing_feature_exprs(), *_record_feature_exprs()
    )


def find_kickoff_leaks(matches: DataFrame, year: str = CALENDAR_YEAR) -> DataFrame:
    """Return sides whose position or record leaks a same-kickoff result, with the leak-free ``known_*`` values."""
    stats = {"position": "current_position", **dict(zip(RESULTS, RECORD_STATS))}
    paired = matches.select("match_id", *SIDES)
    for prefix, known_at_kickoff in (("", False), ("known_", True)):
        columns = (
            f"{side}_{stat} AS {side}_{prefix}{name}"
            for side in SIDES
            for name, stat in stats.items()
        )
        paired = shuffle_join(
            paired,
            compute_season_features(matches, year, known_at_kickoff).selectExpr(
                "match_id", *columns
            ),
        )
    value_exprs = [
        f"{own_feature(prefix + name)} AS {prefix}{name}"
        for name in stats
        for prefix in ("", "known_")
    ]
    return (
        paired.selectExpr(
            "*",
            "stack(2, true, 'home', home_team, false, 'guest', guest_team) AS (is_home, side, team)",
        )
        .filter("team IS NOT NULL")
        .selectExpr("match_id", "side", "team", *value_exprs)
        .filter(" OR ".join(f"NOT {name} <=> known_{name}" for name in stats))
    )


def _get_order_columns(known_at_kickoff: bool) -> Sequence[str]:
    """Return the ordering columns that determine which matches count as earlier."""
    return MATCH_ORDER[:1] if known_at_kickoff else MATCH_ORDER


def _add_season_columns(matches: DataFrame, year: str) -> DataFrame:
    return matches.withColumns(
        {"year": F.expr(year), "counts": F.expr(COUNTS_FOR_TABLE_CONDITION)}
    )


def _increment_exprs(own: str, other: str) -> dict[str, str]:
    """Return SQL expressions for a match's increment to each season total of its ``home`` or ``guest`` side."""
    result_equals = (
        f"{own}_team IS NOT NULL AND match_date IS NOT NULL AND winning_team <=>"
    )
    return {
        "played": "int(counts)",
        "earned": f"IF(counts, CASE winning_team WHEN '{own}' THEN {WIN} WHEN 'draw' THEN {DRAW} ELSE {LOSS} END, 0)",
        "scored": f"IF(counts, score_{own}_team, 0)",
        "conceded": f"IF(counts, score_{other}_team, 0)",
        "wins_so_far": f"int({result_equals} '{own}')",
        "draws_so_far": f"int({result_equals} 'draw')",
        "losses_so_far": f"int({result_equals} '{other}')",
    }


_INCREMENTS_BY_SIDE = {
    "home_team": _increment_exprs("home", "guest"),
    "guest_team": _increment_exprs("guest", "home"),
}


def _standing_feature_exprs() -> list[str]:
    features = ["year"]
    for side in SIDES:
        features += [
            f"IF({side}_played > 0, {side}_place, NULL) AS {side}_current_position",
            f"{side}_scored AS {side}_goals_scored",
            f"{side}_conceded AS {side}_goals_conceded",
            f"{side}_scored - {side}_conceded AS {side}_goal_difference",
        ]
    return [*features, *_diff_exprs(STANDING_DIFFS)]


def _record_feature_exprs() -> list[str]:
    counts, ratios = [], []
    for side in SIDES:
        side_counts = [f"{side}_{stat}" for stat in RECORD_STATS]
        counts += side_counts
        ratios += [
            f"{count} / greatest({' + '.join(side_counts)}, 1) AS {side}_{result}_pct_so_far"
            for count, result in zip(side_counts, RESULTS)
        ]
    return [*counts, *ratios, *_diff_exprs(RECORD_DIFFS)]


def _diff_exprs(stats: dict[str, str]) -> list[str]:
    return [
        f"home_team_{stat} - guest_team_{stat} AS {name}"
        for name, stat in stats.items()
    ]


def _compute_running_totals(
    matches: DataFrame, totals: Sequence[str], clock: Sequence[str]
) -> DataFrame:
    """Return side rows with the team's first appearance (``debut``) and pre-match season totals ordered by ``clock``.

    The ``running`` struct always holds the pre-match totals ordered by ``MATCH_ORDER``.
    """
    home, guest = _INCREMENTS_BY_SIDE.values()
    # A self-match is a single row that receives the increments of both sides.
    increments = {
        name: F.expr(f"IF(is_home, {home[name]}, 0) + IF(is_guest, {guest[name]}, 0)")
        for name in totals
    }
    first_appearance = F.expr(f"IF(counts, {FIRST_APPEARANCE_EXPR}, NULL)")
    season_spec = LookBackSpec(
        [*SEASON_KEY, "team"],
        MATCH_ORDER,
        totals=increments,
        least={"debut": first_appearance},
    )
    sides = season_spec.over(to_sides(matches, merge_self_matches=True)).withColumn(
        "running", F.struct(*totals)
    )
    if clock == MATCH_ORDER:
        return sides
    same_kickoff_increments = {
        f"unseen_{name}": increment for name, increment in increments.items()
    }
    sides = LookBackSpec(
        [*SEASON_KEY, "team", *clock], MATCH_ORDER[1:], totals=same_kickoff_increments
    ).over(sides, is_costly=True)
    return sides.withColumns(
        {name: F.expr(f"{name} - unseen_{name}") for name in totals}
    )


def _compute_ranked_totals(
    matches: DataFrame, totals: Sequence[str], clock: Sequence[str]
) -> DataFrame:
    """Return one row per match with its ``year`` and both teams' pre-match ``totals`` and ``place``."""
    skew = _measure_season_skew(matches)
    if skew is None:
        return _rank_unsegmented_seasons(matches, totals, clock)
    unsegmented, oversized = Segments(matches, SEASON_KEY, MATCH_ORDER, skew).separate(
        matches
    )
    return _rank_unsegmented_seasons(unsegmented, totals, clock).unionByName(
        _rank_oversized_seasons(oversized, totals, clock)
    )


def _measure_season_skew(matches: DataFrame) -> SkewEstimate | None:
    """Return a skew estimate if any season has too many matches or teams for one task, otherwise None."""
    # Each match adds at most two teams, so only count teams if a season has enough matches to exceed the limit.
    long_season_skew = measure_skew(
        matches, SEASON_KEY, key_rows=HELD_TEAMS // len(SIDES)
    )
    if long_season_skew is None:
        return None
    team_counts = (
        to_sides(matches)
        .groupBy(*SEASON_KEY)
        .agg(F.approx_count_distinct("team", rsd=0.1).alias("teams"))
    )
    return (
        measure_skew(matches, SEASON_KEY)
        if team_counts.filter(F.col("teams") > HELD_TEAMS).isEmpty()
        else long_season_skew
    )


def _rank_oversized_seasons(
    matches: DataFrame, totals: Sequence[str], clock: Sequence[str]
) -> DataFrame:
    """Compute totals with per-team windows and positions with distributed dominance sums."""

    def event_expr(standing: Sequence[str], weight: str, is_query: bool) -> str:
        return f"struct({', '.join(table_sort_exprs(*standing))}, {weight} AS weight, {is_query} AS asks)"

    visible_totals = _TABLE_TOTALS[1:]
    old = [f"running.{name}" for name in visible_totals]
    new = [
        f"{total} + {increment}"
        for total, increment in zip(
            old, ("coalesce(points, 0)", "goals_scored", "goals_conceded")
        )
    ]
    # Query each team's position at the standing visible under `clock`, which is usually the one being retracted.
    event_exprs = [
        event_expr(old, "-int(counts AND running.played > 0)", clock == MATCH_ORDER),
        event_expr(new, "1", False),
    ]
    event_exprs += (
        [] if clock == MATCH_ORDER else [event_expr(visible_totals, "0", True)]
    )
    keep_columns = ["match_id", "year", "is_home", "is_guest", "asks", *totals]
    events = (
        _compute_running_totals(matches, totals, clock)
        .selectExpr("*", f"inline(array({', '.join(event_exprs)}))")
        .filter("asks OR counts")
        .selectExpr(
            "competition",
            "match_date",
            *TABLE_SORT_COLUMNS,
            "weight",
            "NOT asks AS moves",
            *keep_columns,
        )
    )
    # Sort queries before updates to exclude same-kickoff results. Tied sort keys would prevent segmenting a kickoff.
    time_order = (
        MATCH_ORDER if clock == MATCH_ORDER else ("match_date", "moves", "match_id")
    )
    # With time as the final tiebreaker, a team's own earlier entry ranks above its query, so positions start at 1.
    sides = compute_dominance_sums(
        events, SEASON_KEY, time_order, [*TABLE_SORT_COLUMNS, *time_order], keep_columns
    ).filter("asks")
    return to_matches(
        sides.withColumnRenamed("dominated", "place"),
        [*totals, "place"],
        shared=["year"],
    )


def _rank_unsegmented_seasons(
    matches: DataFrame, totals: Sequence[str], clock: Sequence[str]
) -> DataFrame:
    """Rank seasons that fit in one task. The same task also computes the totals, so only one shuffle is needed."""
    increments = [
        f"bigint({_INCREMENTS_BY_SIDE[side][name]}) AS {side}_{name}"
        for name in totals
        for side in SIDES
    ]
    placeholders = [
        f"0L AS {side}_{name}" for name in (*totals, "place") for side in SIDES
    ]
    schema = matches.selectExpr("match_id", "year", *placeholders).schema
    sorted_matches = matches.repartition(*SEASON_KEY).sortWithinPartitions(
        F.xxhash64(*SEASON_KEY), *SEASON_KEY, *MATCH_ORDER
    )
    rows = sorted_matches.selectExpr(
        *SEASON_KEY, *MATCH_ORDER, *SIDES, *increments
    ).withColumn("_group", F.xxhash64(*SEASON_KEY, *clock))
    return rows.mapInArrow(partial(_rank_in_stretches, totals, clock), schema)


def _rank_in_stretches(
    totals: Sequence[str], clock: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rank matches sorted by season and time in chunks, holding only one chunk and its initial standings in memory.

    A chunk is usually one batch and never splits a season's matches with equal ``clock`` values.
    """
    buffer, state = [], None
    for aligned_batches in align_batches_to_groups(batches):
        buffer += aligned_batches
        if state is None or TEAMS_PER_MATCH * sum(map(len, buffer)) >= len(state.teams):
            ranked, state = _rank_in_task(
                totals, clock, pa.Table.from_batches(buffer).combine_chunks(), state
            )
            buffer = []
            yield from ranked.to_batches()
    if buffer:
        yield from _rank_in_task(
            totals, clock, pa.Table.from_batches(buffer).combine_chunks(), state
        )[0].to_batches()


def _rank_in_task(
    totals: Sequence[str],
    clock: Sequence[str],
    matches: pa.Table,
    table: _StandingsState | None,
) -> tuple[pa.Table, _StandingsState]:
    """Return the totals and positions for a chunk of matches, and the updated standings of its last season.

    Arrays hold all home sides, then all guest sides. Entries are the teams in ``table`` followed by those sides.
    """
    sides = [
        pa.table({name: matches[name] for name in SEASON_KEY} | {"team": matches[side]})
        for side in SIDES
    ]
    table = table or _StandingsState(
        sides[0].slice(0, 0),
        np.zeros(0, np.int64),
        np.zeros((len(totals), 0), np.int64),
    )
    entries = pa.concat_tables([table.teams, *sides])
    num_prior_teams = len(table.teams)
    entry_season = dense_ranks(*encode_sort_keys(entries.select(SEASON_KEY)))
    entry_team = dense_ranks(entry_season, *encode_sort_keys(entries.select(["team"])))
    (prior_season, season), (prior_team, team) = (
        np.split(values, [num_prior_teams]) for values in (entry_season, entry_team)
    )
    sort_keys = [
        np.tile(values, 2) for values in encode_sort_keys(matches.select(MATCH_ORDER))
    ]
    match_rank = dense_ranks(season, *sort_keys)
    time_rank = (
        match_rank if clock == MATCH_ORDER else dense_ranks(season, sort_keys[0])
    )
    increments = np.array(
        [
            np.concatenate([matches[f"{side}_{name}"] for side in SIDES])
            for name in totals
        ]
    )
    team_totals = np.zeros((len(totals), entry_team.max() + 1), np.int64)
    team_totals[:, prior_team] = table.totals
    visible_totals = running = team_totals[:, team] + _exclusive_prefix_sums(
        increments, team, match_rank
    )

    counts = increments[0]
    has_played = table.totals[0] > 0
    entry_order = num_prior_teams + 2 * match_rank + np.repeat([0, 1], len(matches))
    first_appearance = np.full(team_totals.shape[1], len(entries))
    first_appearance[prior_team[has_played]] = table.debuts[has_played]
    np.minimum.at(first_appearance, team[counts > 0], entry_order[counts > 0])

    # Each side retracts its old standing and adds a new one. Positions are queried at the first set of events.
    events = [
        (running[:4], -counts * (running[0] > 0)),
        (running[:4] + increments[:4], counts),
    ]
    if clock != MATCH_ORDER:
        visible_totals = team_totals[:, team] + _exclusive_prefix_sums(
            increments, team, time_rank
        )
        events.insert(0, (visible_totals[:4], 0 * counts))
    # Carried-over standings are added before any match of their season.
    (_, earned, scored, conceded), weights = map(
        np.hstack, zip(*events, (table.totals[:4], has_played))
    )
    seasons, first_appearances, times = (
        np.append(np.tile(side_values, len(events)), prior_values)
        for side_values, prior_values in (
            (season, prior_season),
            (first_appearance[team], first_appearance[prior_team]),
            (time_rank, np.full(num_prior_teams, -1)),
        )
    )
    # Seasons sort ascending in time but descending in standing rank, so events never affect another season.
    standing_ranks = dense_ranks(
        -seasons, -earned, conceded - scored, -scored, first_appearances
    )
    teams_above = earlier_and_lower(
        dense_ranks(seasons, times), standing_ranks, weights
    )

    columns = {name: matches[name] for name in ("match_id", "year")}
    for name, values in zip(
        (*totals, "place"), (*visible_totals, 1 + teams_above[: len(team)])
    ):
        columns |= {
            f"{side}_{name}": side_values
            for side, side_values in zip(SIDES, np.split(values, 2))
        }

    for total, values in zip(team_totals, increments):
        np.add.at(total, team, values)
    last_season_indices = np.flatnonzero(entry_season == season[-1])
    team_ids, first_indices = np.unique(
        entry_team[last_season_indices], return_index=True
    )
    next_state = _StandingsState(
        entries.take(last_season_indices[first_indices]),
        dense_ranks(first_appearance[team_ids]),
        team_totals[:, team_ids],
    )
    return pa.table(columns), next_state


def _exclusive_prefix_sums(
    increments: np.ndarray, team: np.ndarray, turn: np.ndarray
) -> np.ndarray:
    """Sum each row of ``increments`` over the same team's entries with a strictly lower ``turn``."""
    group_rank = dense_ranks(team, turn)
    prefix_sums = np.pad(
        increments[:, np.argsort(group_rank)], [(0, 0), (1, 0)]
    ).cumsum(axis=1)
    group_start, team_start = (
        np.cumsum(np.bincount(ranks + 1))[ranks] for ranks in (group_rank, team)
    )
    return prefix_sums[:, group_start] - prefix_sums[:, team_start]
