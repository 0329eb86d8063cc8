"""DuckDB SQL that reproduces the final results of :mod:`touchline.queries.streams`."""

from touchline.queries.evaluation_sql import DECIDED_OUTCOMES, DISTINCT_SCORES
from touchline.queries.records_sql import CLEAN_RECORDS
from touchline.queries.standings_sql import appearances_sql

LATEST_FIXTURES = f"""
SELECT data_source, home_team, guest_team, record_id, competition, scraped_at, match_date,
       score_home_team, score_guest_team, winning_team, count(*) OVER fixture AS versions
FROM ({CLEAN_RECORDS}) WHERE home_team || guest_team IS NOT NULL
WINDOW fixture AS (PARTITION BY data_source, home_team, guest_team)
QUALIFY row_number() OVER (fixture ORDER BY scraped_at DESC, record_id DESC) = 1"""

CURRENT_FORM = f"""
SELECT team, list(match_id ORDER BY turn DESC) AS match_ids, max(match_date) AS last_match_date,
       count(*) FILTER (result = 'win') AS wins, count(*) FILTER (result = 'draw') AS draws,
       count(*) FILTER (result = 'loss') AS loses, coalesce(sum(scored), 0)::BIGINT AS goals_scored,
       coalesce(sum(conceded), 0)::BIGINT AS goals_conceded, goals_scored - goals_conceded AS goal_difference
FROM (FROM ({appearances_sql("match_history")})
      WHERE team IS NOT NULL AND match_date IS NOT NULL AND (side = 'home' OR team IS DISTINCT FROM opponent)
      QUALIFY row_number() OVER (PARTITION BY team ORDER BY turn DESC) <= 5)
GROUP BY team"""

CRAWL_HEALTH = """
SELECT page_kind, fetched_at::DATE AS fetch_day, count(*) AS fetches,
       count(*) FILTER (status = 200 AND length(html) > 0) AS accepted,
       count(*) FILTER (status = 200 AND coalesce(html, '') = '') AS empty, count(*) FILTER (status != 200) AS failed
FROM (SELECT 'round' AS page_kind, * FROM round_pages UNION SELECT 'detail', * FROM detail_pages)
GROUP BY ALL"""

MONTHLY_ACCURACY = f"""
SELECT run_id, date_trunc('month', scored_at)::DATE AS month_start, count(*) AS scores,
       count(outcome || winning_team) AS judged,
       count(*) FILTER (outcome = winning_team OR outcome = 'not_home' AND winning_team != 'home') AS correct,
       correct / nullif(judged, 0) AS accuracy
FROM {DISTINCT_SCORES} JOIN ({DECIDED_OUTCOMES}) USING (score_id, run_id) LEFT JOIN match_history USING (match_id)
GROUP BY run_id, month_start"""
