"""DuckDB SQL equivalents of the queries in :mod:`touchline.queries.records`."""

from touchline.schemas import MATCH_HISTORY, RAW_RECORD

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]*"
_SCORE_PATTERN = f"([0-9]+){_WHITESPACE_PATTERN}x{_WHITESPACE_PATTERN}([0-9]+)"
_KICKOFF_PATTERN = r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}"
_ISO_DATETIME_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?"
)
_LINEUP_JSON_SCHEMA = """[{"number": "VARCHAR", "position": "VARCHAR", "name": "VARCHAR", "substitution_status": "VARCHAR",
    "yellow_card": "BOOLEAN", "red_card": "BOOLEAN", "goals": "INTEGER"}]"""


def clean_records_sql(source_table: str) -> str:
    """Return SQL that parses the scores and dates of raw records into typed columns."""
    return f"""
SELECT * EXCLUDE (score) REPLACE (
    CASE WHEN regexp_full_match(match_date, '{_KICKOFF_PATTERN}')
         THEN try_strptime(match_date, '%d/%m/%Y %H:%M') END AS match_date,
    CASE WHEN regexp_full_match(date_added, '{_ISO_DATETIME_PATTERN}')
         THEN try_cast(left(date_added, 26) AS TIMESTAMP) END AS date_added),
    try_cast(regexp_extract(score, '{_SCORE_PATTERN}', 1) AS BIGINT) AS score_home_team,
    try_cast(regexp_extract(score, '{_SCORE_PATTERN}', 2) AS BIGINT) AS score_guest_team,
    CASE sign(score_home_team - score_guest_team)
         WHEN 1 THEN 'home' WHEN -1 THEN 'guest' WHEN 0 THEN 'draw' END AS winning_team
FROM {source_table}"""


CLEAN_RECORDS = clean_records_sql("raw_matches")
SPLIT_SCORES = f"SELECT record_id, score_home_team, score_guest_team, winning_team FROM ({CLEAN_RECORDS})"
PARSED_DATES = f"SELECT record_id, match_date, date_added FROM ({CLEAN_RECORDS})"
EXPORTED_RECORDS = "SELECT * FROM raw_matches"
COMPLETE_MATCHES = "SELECT * FROM match_history WHERE COLUMNS(*) IS NOT NULL"

_STORED_RECORDS = """
SELECT file_id, competition, t.key AS table_name, r.key AS doc_id, r.value AS record
FROM (SELECT *, CASE WHEN json_valid(content) THEN content ELSE '{}' END AS store FROM match_files),
     json_each(store) t, json_each(t.value) r
WHERE json_type(store) = 'OBJECT' AND t.type = 'OBJECT' AND r.type = 'OBJECT'"""

_RECORD_FIELDS = ", ".join(
    (
        f"from_json(record -> '{name}', '{_LINEUP_JSON_SCHEMA}') AS {name}"
        if "lineup" in name
        else f"record ->> '{name}' AS {name}"
    )
    for name in RAW_RECORD.names
)
DOCUMENT_SCAN = f"""
SELECT file_id, doc_id, competition, {_RECORD_FIELDS} FROM ({_STORED_RECORDS}) WHERE table_name = 'matches'"""

# A field is a JSON path without its array indices. Fields holding only objects or only arrays have no scalar type.
STORED_SCALARS = f"""
WITH RECURSIVE nodes AS (
    SELECT file_id, doc_id, '' AS path, []::VARCHAR[] AS field, record AS content, 'OBJECT' AS kind
    FROM ({_STORED_RECORDS}) WHERE table_name = 'matches'
    UNION ALL
    SELECT file_id, doc_id, n.path || '/' || replace(replace(m.key, '~', '~0'), '/', '~1'),
           list_append(field, if(kind = 'OBJECT', '.' || m.key, '[]')), m.value,
           CASE WHEN m.type NOT LIKE '%INT' THEN m.type
                WHEN try_cast(m.value AS BIGINT) IS NULL THEN 'DOUBLE' ELSE 'BIGINT' END
    FROM nodes n, json_each(content) m WHERE kind IN ('OBJECT', 'ARRAY') AND m.type != 'NULL'),
types AS (
    SELECT field, CASE WHEN kinds IN ('BOOLEAN', 'BIGINT', 'DOUBLE') THEN lower(kinds)
                       WHEN kinds = 'BIGINT,DOUBLE' THEN 'double' ELSE 'string' END AS value_type
    FROM (SELECT field, string_agg(DISTINCT kind ORDER BY kind) AS kinds FROM nodes GROUP BY field)
    WHERE kinds NOT IN ('OBJECT', 'ARRAY'))
SELECT file_id, doc_id, path, value_type, if(value_type = 'double', content::DOUBLE::VARCHAR, content ->> '$') AS value
FROM nodes JOIN types USING (field)
ANTI JOIN types above ON len(above.field) < len(nodes.field) AND above.field = nodes.field[:len(above.field)]"""

DOCUMENT_KEY_CENSUS = f"""
SELECT table_name, f.key AS field, count(*) AS records, count(*) FILTER (f.type = 'NULL') AS null_values,
       any_value(table_records) - count(*) AS absent, count(DISTINCT file_id) AS files
FROM (SELECT *, count(*) OVER (PARTITION BY table_name) AS table_records FROM ({_STORED_RECORDS})), json_each(record) f
GROUP BY ALL"""

TABLE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, {index} AS column_index, '{field.dataType.simpleString()}' AS data_type,
        count(*) AS total_rows, count({field.name}) AS non_null, total_rows - non_null AS "nulls" FROM match_history"""
    for index, field in enumerate(MATCH_HISTORY, start=1)
)

RAW_QUALITY_REPORT = f"""
SELECT competition, count(*) AS records,
       count(*) - count(winning_team) AS no_result,
       count(*) - count(match_date) AS no_date,
       count(*) - count(date_added) AS no_date_added,
       count(*) - count(nullif(home_team, '') || nullif(guest_team, '')) AS no_team,
       count(*) - count(home_formation || away_formation) AS no_formation,
       count(*) FILTER (len(home_lineup) * len(away_lineup) = 0) AS no_lineup,
       count(*) FILTER (nth > 1) AS repeats
FROM (SELECT *, row_number() OVER (PARTITION BY competition, data_source, home_team, guest_team) AS nth
      FROM ({CLEAN_RECORDS}))
GROUP BY competition"""

KICKOFF_CLASHES = """
SELECT team, match_date, count(*) AS matches, count(DISTINCT opponent) AS opponents,
       count(DISTINCT competition) AS competitions, min(match_id) AS first_match_id, max(match_id) AS last_match_id
FROM (SELECT match_id, match_date, competition, home_team AS team, guest_team AS opponent FROM match_history
      UNION SELECT match_id, match_date, competition, guest_team, home_team FROM match_history)
WHERE team IS NOT NULL AND match_date IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2"""

CLASHING_MATCHES = f"""
WITH clashes AS ({KICKOFF_CLASHES})
SELECT match_id, competition, m.match_date, home_team, guest_team,
       h.matches AS home_team_matches, h.opponents AS home_team_opponents,
       g.matches AS guest_team_matches, g.opponents AS guest_team_opponents
FROM match_history m
LEFT JOIN clashes h ON h.team = home_team AND h.match_date = m.match_date
LEFT JOIN clashes g ON g.team = guest_team AND g.match_date = m.match_date
WHERE coalesce(h.team, g.team) IS NOT NULL"""

LINEUP_PREVIEW = """
SELECT record_id, side, team, len(lineup)::INT AS players, [player.name FOR player IN lineup[1:3]] AS first_names
FROM (SELECT record_id, 'home' AS side, home_team AS team, home_lineup AS lineup FROM raw_matches
      UNION ALL SELECT record_id, 'guest', guest_team, away_lineup FROM raw_matches)
WHERE len(lineup) > 0"""

LINEUP_GOAL_AUDIT = """
SELECT match_id, side, team, score, coalesce(list_sum([player.goals FOR player IN lineup]), 0)::BIGINT AS lineup_goals,
       score - lineup_goals AS unexplained
FROM (SELECT match_id, 'home' AS side, home_team AS team, score_home_team AS score, home_lineup AS lineup
      FROM match_history
      UNION ALL SELECT match_id, 'guest', guest_team, score_guest_team, away_lineup FROM match_history)
WHERE len(lineup) > 0 AND score != lineup_goals"""

DEDUPLICATED_MATCHES = """
SELECT * FROM match_history QUALIFY match_id = max(match_id) OVER (PARTITION BY data_source, home_team, guest_team)"""

PLAYER_SEASON_TOTALS = f"""
SELECT competition, year(match_date)::INT AS year, team, p.name AS name, count(*) AS listings,
       coalesce(sum(p.goals), 0)::BIGINT AS goals,
       count(*) FILTER (p.yellow_card) AS yellow_cards, count(*) FILTER (p.red_card) AS red_cards,
       count(*) FILTER (p.substitution_status = 'substituted_in') AS substituted_in,
       count(*) FILTER (p.substitution_status = 'substituted_out') AS substituted_out
FROM (SELECT competition, match_date, home_team AS team, unnest(home_lineup) AS p FROM ({DEDUPLICATED_MATCHES})
      UNION ALL SELECT competition, match_date, guest_team, unnest(away_lineup) FROM ({DEDUPLICATED_MATCHES}))
WHERE match_date IS NOT NULL AND team IS NOT NULL AND p.name IS NOT NULL
GROUP BY ALL"""

RECRAWL_BACKLOG = f"""
SELECT data_source, count(*) AS fixtures, count(*) FILTER (is_overdue) AS overdue,
       count(winning_team) FILTER (home_formation || away_formation IS NULL) AS lacking_details,
       min(match_date) FILTER (is_overdue) AS oldest_overdue
FROM (SELECT *, winning_team IS NULL
                AND (match_date IS NULL OR match_date < (SELECT max(date_added) FROM match_history)) AS is_overdue
      FROM ({DEDUPLICATED_MATCHES}) WHERE data_source || home_team || guest_team IS NOT NULL)
GROUP BY data_source HAVING overdue + lacking_details > 0"""

SCORE_REVISIONS = f"""
WITH crawls AS (
    SELECT record_id, data_source, home_team, guest_team,
           if(winning_team IS NULL, NULL, score_home_team) AS home,
           if(winning_team IS NULL, NULL, score_guest_team) AS guest,
           row_number() OVER (PARTITION BY data_source, home_team, guest_team ORDER BY scraped_at, record_id) AS nth
    FROM ({CLEAN_RECORDS}))
SELECT b.record_id, a.record_id AS previous_record_id, b.data_source, b.home_team, b.guest_team,
       a.home AS old_home_score, a.guest AS old_guest_score, b.home AS new_home_score, b.guest AS new_guest_score,
       CASE WHEN a.home IS NULL THEN 'added' WHEN b.home IS NULL THEN 'withdrawn' ELSE 'corrected' END AS kind
FROM crawls a JOIN crawls b ON a.data_source = b.data_source AND a.home_team = b.home_team
                           AND a.guest_team = b.guest_team AND a.nth + 1 = b.nth
WHERE a.home IS DISTINCT FROM b.home OR a.guest IS DISTINCT FROM b.guest"""

MERGED_FIXTURES = f"""
SELECT * EXCLUDE (match_id, is_raw), match_id AS source_id,
       CASE WHEN NOT is_raw THEN 'kept' WHEN bool_and(is_raw) OVER fixture THEN 'inserted' ELSE 'updated' END AS action
FROM (SELECT *, false AS is_raw FROM match_history UNION ALL SELECT *, true FROM ({CLEAN_RECORDS}))
WHERE data_source || home_team || guest_team IS NOT NULL
WINDOW fixture AS (PARTITION BY data_source, home_team, guest_team)
QUALIFY row_number() OVER (fixture ORDER BY scraped_at DESC NULLS LAST, is_raw DESC, match_id DESC) = 1"""

UNIFIED_TEAM_NAMES = r"""
WITH spellings AS (
    SELECT spelling, count(*) AS mentions,
           trim(regexp_replace(lower(nfc_normalize(spelling)), '[\p{Z}\x09-\x0D\x{85}]+', ' ', 'g')) AS team
    FROM (SELECT unnest([home_team, guest_team]) AS spelling FROM match_history) GROUP BY spelling),
usual AS (
    SELECT spelling, first(spelling) OVER (PARTITION BY team ORDER BY mentions DESC, spelling) AS name FROM spellings)
SELECT m.* REPLACE (h.name AS home_team, g.name AS guest_team),
       h.name IS DISTINCT FROM m.home_team OR g.name IS DISTINCT FROM m.guest_team AS renamed
FROM match_history m LEFT JOIN usual h ON h.spelling = m.home_team LEFT JOIN usual g ON g.spelling = m.guest_team"""

LINEUP_FEATURES = """
WITH entries AS (
    FROM (SELECT match_id, match_date, 'home' AS side, home_team AS team, unnest(home_lineup) AS p FROM match_history
          UNION ALL SELECT match_id, match_date, 'guest', guest_team, unnest(away_lineup) FROM match_history)
    WHERE match_date IS NOT NULL AND team IS NOT NULL AND p.name IS NOT NULL),
ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY team ORDER BY match_date, match_id, side DESC) AS nth FROM entries),
listed AS (
    SELECT DISTINCT match_id, side, team, match_date, p.name AS name,
           min(nth) OVER (PARTITION BY team, match_date) - 1 AS latest
    FROM ranked)
SELECT l.match_id, l.side, l.team, count(DISTINCT l.name) AS players, count(*) FILTER (e.nth IS NULL) AS newcomers,
       if(l.latest = 0, NULL, count(DISTINCT l.name) FILTER (e.nth = l.latest)) AS kept_players,
       count(e.nth) AS earlier_listings, coalesce(sum(e.p.goals), 0)::BIGINT AS earlier_goals,
       count(*) FILTER (e.p.yellow_card) AS earlier_yellow_cards, count(*) FILTER (e.p.red_card) AS earlier_red_cards
FROM listed l LEFT JOIN ranked e ON e.team = l.team AND e.p.name = l.name AND e.match_date < l.match_date
GROUP BY l.match_id, l.side, l.team, l.latest"""
