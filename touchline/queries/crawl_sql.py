"""DuckDB reference SQL for the queries in :mod:`touchline.queries.crawl` that do not require HTML parsing."""

CRAWL_PLAN = """
SELECT plan_id, n::INT AS round_number, competition, season_year,
       base_url || '/' || season_year || '/rodada/' || n AS url
FROM (SELECT *, unnest(generate_series(first_round, last_round)) AS n FROM crawl_seasons)"""
