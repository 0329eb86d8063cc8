"""DuckDB reference SQL for the queries in :mod:`touchline.queries.models` that need no randomness or model fitting."""

from touchline.models.samples import MODEL_FEATURES
from touchline.queries.histories_sql import EXTENDED_FEATURES
from touchline.queries.records_sql import COMPLETE_MATCHES

MODEL_TABLE = f"""
SELECT match_id, [{", ".join(f"{name}::DOUBLE" for name in MODEL_FEATURES)}] AS features, winning_team,
       CASE winning_team WHEN 'draw' THEN 0 WHEN 'guest' THEN 1 WHEN 'home' THEN 2 END AS target
FROM ({EXTENDED_FEATURES}) WHERE list_count(features) = {len(MODEL_FEATURES)}"""

OUTCOME_LABELS = f"""
SELECT match_id, winning_team, (dense_rank() OVER (ORDER BY winning_team) - 1)::INT AS alphabetical_code,
       CASE winning_team WHEN 'home' THEN 0 WHEN 'guest' THEN 1 WHEN 'draw' THEN 2 END AS fixed_code,
       (winning_team = 'home')::INT AS home_wins,
       winning_team = 'draw' AS is_draw, winning_team = 'guest' AS is_guest, winning_team = 'home' AS is_home
FROM ({COMPLETE_MATCHES})"""

CLASS_WEIGHTS = f"""
SELECT winning_team, matches, matches / sum(matches) OVER () AS share,
       avg(matches) OVER () / matches AS balanced_weight, 1 / matches / sum(1 / matches) OVER () AS inverse_weight
FROM (SELECT winning_team, count(*) AS matches FROM ({COMPLETE_MATCHES}) GROUP BY ALL)"""
