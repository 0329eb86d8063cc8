"""DuckDB reference SQL for :mod:`touchline.queries.histories`, using self-joins instead of rolling windows."""

from touchline.queries.records_sql import COMPLETE_MATCHES
from touchline.queries.standings_sql import (
    FEATURE_TABLE,
    appearances_sql,
    join_sides_sql,
)

_NUMBERED_APPEARANCES = f"""
SELECT *, row_number() OVER (PARTITION BY team ORDER BY turn) AS seq FROM ({appearances_sql(f"({COMPLETE_MATCHES})")})"""

TEAM_MATCH_ROWS = f"""
SELECT match_id, side, match_date, team, opponent, side = 'home' AS is_home, scored AS goals_scored,
       conceded AS goals_conceded, result, points::BIGINT AS points, seq AS team_match_seq
FROM ({_NUMBERED_APPEARANCES})"""


def _rolling_sql(columns: str) -> str:
    return f"""
WITH a AS ({_NUMBERED_APPEARANCES}),
previous AS (
    SELECT a.match_id, a.side, a.seq, avg(p.points) AS points, stddev_samp(p.points) AS spread,
           avg(p.scored) AS scored, avg(p.conceded) AS conceded,
           CASE WHEN a.team IN (SELECT team FROM a WHERE side = 'home')
                THEN coalesce(avg((p.conceded = 0)::INT), 0) END AS clean
    FROM a LEFT JOIN a p ON p.team = a.team AND p.seq BETWEEN a.seq - 5 AND a.seq - 1
    GROUP BY a.match_id, a.side, a.seq, a.team),
earlier AS (
    SELECT match_id, side, avg((result = 'win')::INT) AS won, avg((result = 'draw')::INT) AS drawn,
           avg((result = 'loss')::INT) AS lost
    FROM (SELECT a.match_id, a.side, p.result FROM a LEFT JOIN a p ON p.team = a.team AND p.match_date < a.match_date
          QUALIFY row_number() OVER (PARTITION BY a.turn ORDER BY p.turn DESC) <= 5)
    GROUP BY ALL),
figures AS (FROM previous JOIN earlier USING (match_id, side))
SELECT h.match_id, {columns} FROM {join_sides_sql("figures")}"""


_POINT_COLUMNS = """h.seq AS home_team_match_seq, g.seq AS away_team_match_seq,
    h.points AS home_rolling_points_avg, h.spread AS home_rolling_points_std,
    g.points AS away_rolling_points_avg, g.spread AS away_rolling_points_std"""
_RATIO_COLUMNS = """h.won AS home_win_ratio_last5, h.drawn AS home_draw_ratio_last5, h.lost AS home_loss_ratio_last5,
    g.won AS guest_win_ratio_last5, g.drawn AS guest_draw_ratio_last5, g.lost AS guest_loss_ratio_last5"""
_GOAL_COLUMNS = """h.scored AS home_team_goals_scored_last_5, h.conceded AS home_team_goals_conceded_last_5,
    g.scored AS guest_team_goals_scored_last_5, g.conceded AS guest_team_goals_conceded_last_5"""
_CLEAN_SHEET_COLUMNS = (
    "h.clean AS home_team_cs_freq_last5, g.clean AS guest_team_cs_freq_last5"
)

ROLLING_POINTS = _rolling_sql(_POINT_COLUMNS)
RECENT_RATIOS = _rolling_sql(_RATIO_COLUMNS)
ROLLING_GOALS = _rolling_sql(_GOAL_COLUMNS)
CLEAN_SHEETS = _rolling_sql(_CLEAN_SHEET_COLUMNS)
DERIVED_FEATURES = _rolling_sql("""h.points - g.points AS home_adv_pts_diff,
    h.scored - h.conceded AS home_goal_dominance_last5, g.scored - g.conceded AS away_goal_dominance_last5,
    h.won * h.points AS home_win_power, g.won * g.points AS away_win_power,
    (abs(h.points - g.points) < 0.5) IS TRUE AS is_stalemate,
    h.clean / (h.conceded + 0.1) AS home_defense_strength, g.clean / (g.conceded + 0.1) AS away_defense_strength,
    h.points - g.points AS home_away_strength_diff,
    h.scored / (h.conceded + 0.1) AS home_attack_defense_ratio,
    g.scored / (g.conceded + 0.1) AS away_attack_defense_ratio,
    h.won * h.seq AS home_win_streak, g.lost * g.seq AS away_loss_streak""")

HEAD_TO_HEAD = f"""
WITH m AS (SELECT *, list_sort([home_team, guest_team]) AS pair,
                  row_number() OVER (PARTITION BY pair ORDER BY match_date, match_id) AS nth,
                  CASE winning_team WHEN 'home' THEN home_team WHEN 'guest' THEN guest_team END AS winner
           FROM ({COMPLETE_MATCHES}))
SELECT m.match_id,
       count(*) FILTER (p.winner = m.home_team) / greatest(count(p.nth), 1) AS home_team_h2h_win_pct,
       count(*) FILTER (p.winner != m.home_team) / greatest(count(p.nth), 1) AS guest_team_h2h_win_pct,
       count(*) FILTER (p.winning_team = 'draw') / greatest(count(p.nth), 1) AS h2h_draw_pct,
       coalesce(avg(if(p.home_team = m.home_team, 1, -1) * (p.score_home_team - p.score_guest_team)), 0)
           AS home_team_h2h_gd_trend,
       0 - home_team_h2h_gd_trend AS guest_team_h2h_gd_trend
FROM m LEFT JOIN m p ON p.pair = m.pair AND p.nth BETWEEN m.nth - 5 AND m.nth - 1
GROUP BY m.match_id"""

EXTENDED_FEATURES = f"""
SELECT * FROM (SELECT match_id, match_date, home_team, guest_team, winning_team FROM match_history)
JOIN ({_rolling_sql(", ".join([_POINT_COLUMNS, _RATIO_COLUMNS, _GOAL_COLUMNS, _CLEAN_SHEET_COLUMNS]))}) USING (match_id)
JOIN ({HEAD_TO_HEAD}) USING (match_id) JOIN ({DERIVED_FEATURES}) USING (match_id)"""

_LABEL_EXPR = (
    "(list_position(['home', 'guest', 'draw'], winning_team) - 1)::INT AS label"
)
_REQUESTS = "(SELECT DISTINCT request_id AS match_id, home_team, guest_team, match_date FROM prediction_requests)"
_FORM_COLUMNS = [
    f"{name}_last_5"
    for name in (
        "wins",
        "draws",
        "loses",
        "goals_scored",
        "goals_conceded",
        "goal_difference",
    )
]
_RECORD_COLUMNS = ["wins_so_far", "draws_so_far", "losses_so_far"]
_DIFF_COLUMNS = ["current_position", "goals_scored", "goals_conceded", *_RECORD_COLUMNS]
_SEASON_COLUMNS = [
    *_DIFF_COLUMNS[:3],
    "goal_difference",
    *_RECORD_COLUMNS,
    "wins_pct_so_far",
    "draws_pct_so_far",
    "losses_pct_so_far",
]
_COMPLETE_FEATURES = f"SELECT * FROM ({FEATURE_TABLE}) WHERE COLUMNS(*) IS NOT NULL"


def _format_columns(template: str, columns: list[str]) -> str:
    return ", ".join(map(template.format, columns))


def _last_ten_matches_sql(targets: str, history: str, stat_columns: list[str]) -> str:
    """Build SQL that collects the team's last ten prior ``history`` rows as ``past``, per match and side in ``targets``."""
    return f"""
SELECT q.match_id, q.side,
       coalesce(list(entry ORDER BY p.match_date DESC, p.match_id DESC) FILTER (entry IS NOT NULL), [])[1:10] AS past
FROM (SELECT match_id, match_date, 'home' AS side, home_team AS team FROM {targets}
      UNION ALL SELECT match_id, match_date, 'guest', guest_team FROM {targets}) q
LEFT JOIN (SELECT match_id, match_date, home_team AS team,
                  [score_home_team, score_guest_team, 1, {_format_columns("home_team_{}", stat_columns)}]::DOUBLE[] AS entry
           FROM {history}
           UNION ALL
           SELECT match_id, match_date, guest_team,
                  [score_guest_team, score_home_team, 0, {_format_columns("guest_team_{}", stat_columns)}]::DOUBLE[]
           FROM {history} WHERE guest_team != home_team) p
       ON p.team = q.team AND p.match_date < q.match_date
GROUP BY q.match_id, q.side"""


_BASIC_SEQUENCE_EXPR = " || ".join(
    f"[coalesce({alias}.past[i], [0, 0, 0]) FOR i IN range(1, 11)]" for alias in "hg"
)

MATCH_SEQUENCES = f"""
WITH kept AS ({COMPLETE_MATCHES}), halves AS ({_last_ten_matches_sql("kept", "kept", [])})
SELECT h.match_id, {_BASIC_SEQUENCE_EXPR} AS x, flatten(x) AS x_flat, {_LABEL_EXPR}
FROM {join_sides_sql("halves")} JOIN kept ON kept.match_id = h.match_id"""

REQUEST_SEQUENCES = f"""
WITH kept AS ({COMPLETE_MATCHES}), halves AS ({_last_ten_matches_sql(_REQUESTS, "kept", [])})
SELECT h.match_id AS request_id, len(h.past)::INT AS home_matches, len(g.past)::INT AS guest_matches, {_BASIC_SEQUENCE_EXPR} AS x
FROM {join_sides_sql("halves")}"""


def _enriched_side_sql(alias: str, season_template: str, diff_template: str) -> str:
    timestep_expr = f"if(i <= len({alias}.past), {alias}.past[i] || [{_format_columns(season_template, _SEASON_COLUMNS)}], repeat([0::DOUBLE], 19))"
    return f"[{timestep_expr} || [{_format_columns(diff_template, _DIFF_COLUMNS)}] FOR i IN range(1, 11)]"


ENRICHED_SEQUENCES = f"""
WITH kept AS ({_COMPLETE_FEATURES}), halves AS ({_last_ten_matches_sql("kept", "kept", _FORM_COLUMNS)})
SELECT h.match_id, {_enriched_side_sql("h", "home_team_{}", "home_team_{0} - guest_team_{0}")}
                || {_enriched_side_sql("g", "guest_team_{}", "home_team_{0} - guest_team_{0}")} AS x, {_LABEL_EXPR}
FROM {join_sides_sql("halves")} JOIN kept ON kept.match_id = h.match_id"""

_LATEST_STATS_CLAUSE = f"""
FROM (SELECT home_team AS team, 'home' AS side, match_id, match_date, {_format_columns("home_team_{0} AS {0}", _SEASON_COLUMNS)} FROM kept
      UNION ALL SELECT guest_team, 'guest', match_id, match_date, {_format_columns("guest_team_{}", _SEASON_COLUMNS)} FROM kept)
QUALIFY row_number() OVER (PARTITION BY team, side ORDER BY match_date DESC, match_id DESC) = 1"""

LATEST_TEAM_STATS = (
    f"WITH kept AS ({_COMPLETE_FEATURES}) SELECT * {_LATEST_STATS_CLAUSE}"
)

_HOME_SEQUENCE_EXPR = _enriched_side_sql("h", "hosts.{}", "hosts.{0} - guests.{0}")
ENRICHED_REQUEST_SEQUENCES = f"""
WITH kept AS ({_COMPLETE_FEATURES}), halves AS ({_last_ten_matches_sql(_REQUESTS, "kept", _FORM_COLUMNS)}), latest AS ({_LATEST_STATS_CLAUSE})
SELECT r.match_id AS request_id, hosts.team IS NOT NULL AND guests.team IS NOT NULL AS scorable,
       CASE WHEN scorable THEN {_HOME_SEQUENCE_EXPR} || CASE WHEN r.home_team = r.guest_team THEN {_HOME_SEQUENCE_EXPR}
            ELSE {_enriched_side_sql("g", "guests.{}", "hosts.{0} - guests.{0}")} END END AS x
FROM {join_sides_sql("halves")} JOIN {_REQUESTS} r ON r.match_id = h.match_id
LEFT JOIN latest hosts ON hosts.team = r.home_team AND hosts.side = 'home'
LEFT JOIN latest guests ON guests.team = r.guest_team AND guests.side = 'guest'"""
