"""Fixed-length match histories of both teams as model input, for played matches and prediction requests.

A sequence ``x`` holds ``n`` entries for the home team, then ``n`` for the guest: each team's last matches
with a strictly earlier kickoff, newest first, padded at the end. Requests use the same code path as
training samples to avoid training-serving skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.outcomes import encode_outcome
from touchline.functions.small_numbers import (
    double_array_sql,
    pack_entry_sql,
    unpack_entries_sql,
)
from touchline.operators.form import form_column_names
from touchline.operators.season import RECORD_DIFFS, SEASON_STATS, STANDING_DIFFS
from touchline.operators.sides import (
    MATCH_ORDER,
    SIDES,
    own_feature,
    to_matches,
    to_sides,
)
from touchline.scaling.joins import lookup_join
from touchline.scaling.look_back import LookBackSpec

SEQUENCE_LENGTH = 10
# Features of a past match in a basic entry.
MATCH_FEATURES = ("goals_scored", "goals_conceded", "is_home")
# An enriched entry adds the team's form at that match, its current SEASON_STATS, and home-guest differences in these.
DIFF_STATS = (*STANDING_DIFFS.values(), *RECORD_DIFFS.values())
ENRICHED_MATCH_FEATURES = (*MATCH_FEATURES, *map(own_feature, form_column_names()))

_ENTRY_COLUMNS = ("entry_code", "entry_numbers")


def build_match_sequences(
    matches: DataFrame, n: int = SEQUENCE_LENGTH, keep: Sequence[str] = ()
) -> DataFrame:
    """Build ``x`` of shape ``(2n, 3)``, its flattened ``x_flat`` and the outcome ``label`` for each complete match."""
    sides = _add_history(
        _add_packed_entry(_to_labeled_sides(matches), MATCH_FEATURES), n
    )
    return (
        _unpack_history(to_matches(sides, ["past"], ["label", *keep]), MATCH_FEATURES)
        .withColumn("x", F.expr(_basic_sequence_expr(n)))
        .selectExpr("match_id", "x", "flatten(x) AS x_flat", "label", *keep)
    )


def build_enriched_sequences(
    features: DataFrame, n: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build ``x`` of shape ``(2n, 25)`` and the outcome ``label`` for each complete row of the feature table."""
    sides = _to_labeled_sides(features)
    key_columns = ["match_id", "label", "is_home", "is_guest"]
    histories = _add_history(
        _add_packed_entry(sides, ENRICHED_MATCH_FEATURES), n
    ).select(*key_columns, "past")
    # Season stats need no look-back, so they bypass the window and are aggregated directly by match.
    season_stats = sides.selectExpr(
        *key_columns, f"{double_array_sql(map(own_feature, SEASON_STATS))} AS season"
    )
    paired = to_matches(
        histories.unionByName(season_stats, allowMissingColumns=True),
        ["past", "season"],
        ["label"],
    )
    return _add_enriched_sequence(_add_stat_diffs(paired), n).select(
        "match_id", "x", "label"
    )


def get_latest_team_stats(features: DataFrame) -> DataFrame:
    """Return each team's season stats before its latest home match and before its latest away match."""
    stat_exprs = [f"{own_feature(stat)} AS {stat}" for stat in SEASON_STATS]
    return (
        to_sides(features)
        .groupBy("team", F.expr("IF(is_home, 'home', 'guest') AS side"))
        .agg(F.expr(f"max(struct({', '.join([*MATCH_ORDER, *stat_exprs])})) AS latest"))
        .select(
            "team",
            "side",
            *(f"latest.{name}" for name in ("match_id", "match_date", *SEASON_STATS)),
        )
    )


def build_request_sequences(
    requests: DataFrame, matches: DataFrame, n: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build ``x`` for each request from the complete matches before its date, with each team's unpadded length."""
    sides = _add_history_as_of(
        _to_request_sides(requests), _to_labeled_sides(matches), MATCH_FEATURES, n
    )
    return _unpack_history(to_matches(sides, ["past"]), MATCH_FEATURES).selectExpr(
        "match_id AS request_id",
        "size(home_team_past) AS home_matches",
        "size(guest_team_past) AS guest_matches",
        f"{_basic_sequence_expr(n)} AS x",
    )


def build_enriched_request_sequences(
    requests: DataFrame, features: DataFrame, n: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Build the enriched ``x`` for each request, using :func:`get_latest_team_stats` regardless of the request date.

    A request is ``scorable`` if its home team has played at home and its guest away; otherwise ``x`` is null.
    """
    season_stats = get_latest_team_stats(features).selectExpr(
        "team",
        "side = 'home' AS is_home",
        f"{double_array_sql(SEASON_STATS)} AS season",
    )
    sides = _add_history_as_of(
        _to_request_sides(requests),
        _to_labeled_sides(features),
        ENRICHED_MATCH_FEATURES,
        n,
    )
    paired = to_matches(
        lookup_join(sides, season_stats, ["team", "is_home"]),
        ["past", "season"],
        ["same_team"],
    )
    paired = _add_stat_diffs(paired).withColumns(
        {
            "scorable": F.expr(
                "home_team_season IS NOT NULL AND guest_team_season IS NOT NULL"
            ),
            "guest_team_season": F.expr(
                "IF(same_team, home_team_season, guest_team_season)"
            ),
        }
    )
    return _add_enriched_sequence(paired, n).selectExpr(
        "match_id AS request_id", "scorable", "IF(scorable, x, NULL) AS x"
    )


def _to_labeled_sides(matches: DataFrame) -> DataFrame:
    return to_sides(
        matches.withColumn("label", encode_outcome(F.col("winning_team"))),
        merge_self_matches=True,
    )


def _to_request_sides(requests: DataFrame) -> DataFrame:
    return (
        requests.select("request_id", *SIDES, "match_date")
        .distinct()
        .selectExpr("*", "explode(array(true, false)) AS is_home")
        .selectExpr(
            "request_id AS match_id",
            "match_date",
            "IF(is_home, home_team, guest_team) AS team",
            "is_home",
            "NOT is_home AS is_guest",
            "home_team <=> guest_team AS same_team",
        )
    )


def _add_packed_entry(sides: DataFrame, feature_exprs: Sequence[str]) -> DataFrame:
    """Add each side's features in packed form, since every entry is copied into many later matches' histories."""
    return sides.withColumns(
        dict(zip(_ENTRY_COLUMNS, map(F.expr, pack_entry_sql(feature_exprs))))
    )


def _add_history(sides: DataFrame, n: int, counted: str | None = None) -> DataFrame:
    """Add ``past``: the packed entries of the team's last ``n`` matches, newest first."""
    order_columns = ("match_date", counted, "match_id") if counted else MATCH_ORDER
    aggregations = {f"past_{name}": F.collect_list(name) for name in _ENTRY_COLUMNS}
    with_history = LookBackSpec(
        ["team"], order_columns, n, earlier=aggregations, counted=counted
    ).over(sides, is_costly=counted is not None)
    newest_first = (
        F.expr(f"coalesce(reverse(past_{name}), array()) AS {name}")
        for name in _ENTRY_COLUMNS
    )
    return with_history.withColumn("past", F.struct(*newest_first))


def _add_history_as_of(
    request_sides: DataFrame,
    match_sides: DataFrame,
    feature_exprs: Sequence[str],
    n: int,
) -> DataFrame:
    """Add history with an as-of join: requests are sorted among their team's matches but don't count toward ``n``."""
    match_sides = _add_packed_entry(match_sides, feature_exprs).select(
        "team", *MATCH_ORDER, *_ENTRY_COLUMNS
    )
    relevant_sides = lookup_join(
        match_sides, request_sides.select("team").distinct(), ["team"], "left_semi"
    )
    timelines = relevant_sides.withColumn("is_match", F.lit(True)).unionByName(
        request_sides.withColumn("is_match", F.lit(False)), allowMissingColumns=True
    )
    return (
        _add_history(timelines, n, counted="is_match")
        .filter("NOT is_match")
        .select(*request_sides.columns, "past")
    )


def _unpack_history(paired: DataFrame, feature_exprs: Sequence[str]) -> DataFrame:
    """Unpack both teams' ``past`` into one feature array per historical match."""
    history_columns = [f"{side}_past" for side in SIDES]
    return paired.withColumns(
        {
            column: F.expr(
                unpack_entries_sql(
                    *(f"{column}.{name}" for name in _ENTRY_COLUMNS), len(feature_exprs)
                )
            )
            for column in history_columns
        }
    )


def _basic_sequence_expr(n: int) -> str:
    padding = f"array_repeat(0D, {len(MATCH_FEATURES)})"
    side_exprs = [
        f"{side}_past, array_repeat({padding}, {n} - size({side}_past))"
        for side in SIDES
    ]
    return f"concat({', '.join(side_exprs)})"


def _add_stat_diffs(paired: DataFrame) -> DataFrame:
    indices = map(SEASON_STATS.index, DIFF_STATS)
    diff_exprs = (
        f"home_team_season[{index}] - guest_team_season[{index}]" for index in indices
    )
    return paired.withColumn("gaps", F.expr(double_array_sql(diff_exprs)))


def _add_enriched_sequence(paired: DataFrame, n: int) -> DataFrame:
    """Add the enriched ``x``. Entries are unrolled because a lambda would exclude their 500 values from codegen."""
    padding = f"array_repeat(0D, {len(ENRICHED_MATCH_FEATURES) + len(SEASON_STATS)})"
    entries = [
        f"coalesce(concat(get({side}_past, {index}), {side}_season, gaps), concat({padding}, gaps))"
        for side in SIDES
        for index in range(n)
    ]
    return _unpack_history(paired, ENRICHED_MATCH_FEATURES).withColumn(
        "x", F.expr(f"array({', '.join(entries)})")
    )
