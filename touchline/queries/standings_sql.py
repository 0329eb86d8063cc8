"""DuckDB SQL equivalents of the queries in :mod:`touchline.queries.standings`.

These implement the definitions directly, with a self-join for every lookback, and are intended for small tables.
"""

from touchline.queries.records_sql import DEDUPLICATED_MATCHES

_SIDE_ALIASES = {"home_team": "h", "guest_team": "g"}
_COUNTS_FOR_TABLE_CONDITION = (
    "match_date IS NOT NULL AND scored + conceded IS NOT NULL AND team != opponent"
)


def appearances_sql(matches: str) -> str:
    """Return SQL that unpivots matches into one row per side, numbered chronologically by ``turn``."""
    return f"""
SELECT *, CASE WHEN winning_team = side THEN 'win' WHEN winning_team = 'draw' THEN 'draw'
               WHEN winning_team IS NOT NULL THEN 'loss' END AS result,
       CASE result WHEN 'win' THEN 3 WHEN 'draw' THEN 1 ELSE 0 END AS points,
       row_number() OVER (ORDER BY match_date, match_id, side DESC) AS turn
FROM (SELECT match_id, competition, match_date, winning_team, 'home' AS side, home_team AS team,
             guest_team AS opponent, score_home_team AS scored, score_guest_team AS conceded FROM {matches}
      UNION ALL
      SELECT match_id, competition, match_date, winning_team, 'guest', guest_team,
             home_team, score_guest_team, score_home_team FROM {matches})"""


def join_sides_sql(table: str) -> str:
    """Return a self-join clause on ``match_id`` that pairs the home row ``h`` with the guest row ``g``."""
    return f"{table} h JOIN {table} g ON h.match_id = g.match_id AND h.side = 'home' AND g.side = 'guest'"


def _side_columns_sql(*metrics: str) -> str:
    return ", ".join(
        f"{alias}.{metric} AS {side}_{metric}"
        for side, alias in _SIDE_ALIASES.items()
        for metric in metrics
    )


def _recent_form_sql(matches: str, takes_a_place: str = "true") -> str:
    metrics = (
        "wins",
        "draws",
        "loses",
        "goals_scored",
        "goals_conceded",
        "goal_difference",
    )
    return f"""
WITH a AS ({appearances_sql(matches)}),
last_five AS (
    SELECT a.match_id, a.side, p.result, p.scored, p.conceded
    FROM a LEFT JOIN (FROM a WHERE (side = 'home' OR team IS DISTINCT FROM opponent) AND {takes_a_place}) p
           ON p.team = a.team AND p.match_date < a.match_date
    QUALIFY row_number() OVER (PARTITION BY a.match_id, a.side ORDER BY p.turn DESC) <= 5),
form AS (
    SELECT match_id, side, count(*) FILTER (result = 'win') AS wins_last_5,
           count(*) FILTER (result = 'draw') AS draws_last_5, count(*) FILTER (result = 'loss') AS loses_last_5,
           coalesce(sum(scored), 0)::BIGINT AS goals_scored_last_5,
           coalesce(sum(conceded), 0)::BIGINT AS goals_conceded_last_5,
           goals_scored_last_5 - goals_conceded_last_5 AS goal_difference_last_5
    FROM last_five GROUP BY match_id, side)
SELECT h.match_id, {_side_columns_sql(*(f"{metric}_last_5" for metric in metrics))} FROM {join_sides_sql("form")}"""


def _season_positions_sql(matches: str, include_same_kickoff: bool = True) -> str:
    return f"""
WITH a AS ({appearances_sql(matches)}),
table_before AS (
    SELECT m.match_id, p.team, sum(p.scored)::BIGINT AS scored, sum(p.conceded)::BIGINT AS conceded,
           row_number() OVER (PARTITION BY m.match_id ORDER BY sum(p.points) DESC,
                              sum(p.scored - p.conceded) DESC, sum(p.scored) DESC, min(p.turn)) AS place
    FROM {matches} m JOIN (FROM a WHERE {_COUNTS_FOR_TABLE_CONDITION}) p
         ON p.competition = m.competition AND year(p.match_date) = year(m.match_date)
        AND (p.match_date < m.match_date
             OR {include_same_kickoff} AND p.match_date = m.match_date AND p.match_id < m.match_id)
    GROUP BY m.match_id, p.team),
standing AS (
    SELECT a.match_id, side, match_date, place AS current_position, coalesce(t.scored, 0) AS goals_scored,
           coalesce(t.conceded, 0) AS goals_conceded, goals_scored - goals_conceded AS goal_difference
    FROM a LEFT JOIN table_before t USING (match_id, team))
SELECT h.match_id, year(h.match_date)::INT AS year,
       {_side_columns_sql("current_position", "goals_scored", "goals_conceded", "goal_difference")},
       h.current_position - g.current_position AS home_team_position_difference,
       h.goals_scored - g.goals_scored AS home_team_goal_scored_difference,
       h.goals_conceded - g.goals_conceded AS home_team_goal_conceded_difference
FROM {join_sides_sql("standing")}"""


def _season_record_sql(matches: str, include_same_kickoff: bool = True) -> str:
    return f"""
WITH a AS ({appearances_sql(matches)}),
so_far AS (
    SELECT a.match_id, a.side, count(*) FILTER (p.result = 'win') AS wins_so_far,
           count(*) FILTER (p.result = 'draw') AS draws_so_far, count(*) FILTER (p.result = 'loss') AS losses_so_far,
           coalesce(wins_so_far / nullif(count(p.result), 0), 0) AS wins_pct_so_far,
           coalesce(draws_so_far / nullif(count(p.result), 0), 0) AS draws_pct_so_far,
           coalesce(losses_so_far / nullif(count(p.result), 0), 0) AS losses_pct_so_far
    FROM a LEFT JOIN a p ON p.team = a.team AND p.competition = a.competition
                        AND year(p.match_date) = year(a.match_date) AND p.turn < a.turn AND p.match_id != a.match_id
                        AND ({include_same_kickoff} OR p.match_date < a.match_date)
    GROUP BY a.match_id, a.side)
SELECT h.match_id, {_side_columns_sql("wins_so_far", "draws_so_far", "losses_so_far")},
       {_side_columns_sql("wins_pct_so_far", "draws_pct_so_far", "losses_pct_so_far")},
       h.wins_so_far - g.wins_so_far AS wins_difference, h.draws_so_far - g.draws_so_far AS draws_difference,
       h.losses_so_far - g.losses_so_far AS losses_difference
FROM {join_sides_sql("so_far")}"""


def _features_sql(matches: str) -> str:
    return f"""
SELECT * FROM ({_recent_form_sql(matches)})
JOIN ({_season_positions_sql(matches)}) USING (match_id) JOIN ({_season_record_sql(matches)}) USING (match_id)"""


def _league_tables_sql(appearances_query: str, period_col: str) -> str:
    return f"""
SELECT competition, {period_col}, team,
       row_number() OVER (PARTITION BY competition, {period_col} ORDER BY sum(s.points) DESC,
                          sum(scored - conceded) DESC, sum(scored) DESC, min(turn)) AS position,
       count(*) AS played, count(*) FILTER (result = 'win') AS wins, count(*) FILTER (result = 'draw') AS draws,
       count(*) FILTER (result = 'loss') AS losses, sum(s.points)::BIGINT AS points,
       sum(scored)::BIGINT AS goals_scored, sum(conceded)::BIGINT AS goals_conceded,
       sum(scored - conceded)::BIGINT AS goal_difference
FROM ({appearances_query}) s GROUP BY competition, {period_col}, team"""


RECENT_FORM = _recent_form_sql("match_history")
RECENT_FORM_PLAYED = _recent_form_sql(
    "match_history", takes_a_place="result IS NOT NULL"
)
SEASON_POSITIONS = _season_positions_sql("match_history")
SEASON_RECORD = _season_record_sql("match_history")
FEATURE_TABLE = f"SELECT * FROM match_history JOIN ({_features_sql('match_history')}) USING (match_id)"

STANDINGS_AT_KICKOFF = f"""
SELECT * FROM ({_season_positions_sql("match_history", False)})
JOIN ({_season_record_sql("match_history", False)}) USING (match_id)"""

KICKOFF_LEAKS = "\nUNION ALL".join(
    f"""
SELECT match_id, '{side}' AS side, {side}_team AS team,
       s.{side}_team_current_position AS position, k.{side}_team_current_position AS known_position,
       s.{side}_team_wins_so_far AS wins, k.{side}_team_wins_so_far AS known_wins,
       s.{side}_team_draws_so_far AS draws, k.{side}_team_draws_so_far AS known_draws,
       s.{side}_team_losses_so_far AS losses, k.{side}_team_losses_so_far AS known_losses
FROM match_history JOIN (FROM ({SEASON_POSITIONS}) JOIN ({SEASON_RECORD}) USING (match_id)) s USING (match_id)
JOIN ({STANDINGS_AT_KICKOFF}) k USING (match_id)
WHERE team IS NOT NULL AND (position IS DISTINCT FROM known_position
                            OR [wins, draws, losses] != [known_wins, known_draws, known_losses])"""
    for side in ("home", "guest")
)

REFRESHED_FEATURES = f"""
SELECT n.match_id, CASE WHEN o.match_id IS NULL THEN 'inserted'
                        WHEN o IS DISTINCT FROM n THEN 'updated' ELSE 'unchanged' END AS change,
       n.* EXCLUDE (match_id)
FROM ({_features_sql("match_history")}) n
LEFT JOIN ({_features_sql("(FROM match_history WHERE date_added IS NULL OR date_added < '2025-01-01')")}) o
       ON o.match_id = n.match_id"""

_TABLE_SIDES = f"SELECT *, year(match_date)::INT AS year FROM ({appearances_sql('match_history')}) WHERE {_COUNTS_FOR_TABLE_CONDITION}"
LEAGUE_TABLE = _league_tables_sql(_TABLE_SIDES, "year")
LEAGUE_TABLE_AS_OF = _league_tables_sql(
    f"{_TABLE_SIDES} AND match_date < '2024-07-01'", "year"
)
MONTHLY_LEAGUE_TABLES = _league_tables_sql(
    f"""SELECT * FROM ({_TABLE_SIDES})
        JOIN (SELECT DISTINCT competition, year, date_trunc('month', match_date)::DATE AS month_start
              FROM ({_TABLE_SIDES})) USING (competition, year)
        WHERE month(match_date) <= month(month_start)""",
    "month_start",
)

_OUTCOME_SHARE_COLUMNS = """count(*) AS matches, avg((winning_team = 'home')::INT) AS home_win_share,
    avg((winning_team = 'guest')::INT) AS guest_win_share, avg((winning_team = 'draw')::INT) AS draw_share"""

POSITION_GAP_OUTCOMES = f"""
SELECT home_team_position_difference AS position_gap, {_OUTCOME_SHARE_COLUMNS}
FROM match_history JOIN ({SEASON_POSITIONS}) USING (match_id)
WHERE position_gap IS NOT NULL AND winning_team IS NOT NULL GROUP BY ALL"""

FORMATION_MATCHUPS = f"""
SELECT home_formation, away_formation, {_OUTCOME_SHARE_COLUMNS},
       avg(score_home_team) AS mean_home_goals, avg(score_guest_team) AS mean_guest_goals
FROM ({DEDUPLICATED_MATCHES})
WHERE home_formation || away_formation || winning_team IS NOT NULL AND score_home_team + score_guest_team IS NOT NULL
GROUP BY ALL"""
