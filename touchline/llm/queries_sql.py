"""DuckDB equivalents of :mod:`touchline.llm.queries`, limited to the results and columns expressible in SQL."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages),
referred AS (
    SELECT *, if(payload_bytes < 1000, NULL, nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id)) AS target
    FROM payloads)
SELECT * EXCLUDE target, if(target IS NULL, 'response', 'revisit') AS record_type, target AS refers_to FROM referred"""

URL_RULE_MATCHES_SQL = """
WITH rules(verdict, domain, folder) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')),
rests AS (
    SELECT page_id, split_part(split_part(if('://' IN url, url[strpos(url, '://') + 3:], ''), '?', 1), '#', 1) AS rest
    FROM pages),
parts AS (
    SELECT page_id, rest[length(split_part(rest, '/', 1)) + 1:] AS path,
           translate(split_part(rest, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM rests)
SELECT page_id, host, path, domain || folder AS rule, verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, folder)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

REPETITION_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS five
    FROM placed QUALIFY place >= 5),
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1),
covered AS (SELECT doc_id, count(DISTINCT place - back) AS n FROM repeated, range(5) steps(back) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)"""

BASE_LICENSE_PHRASES_SQL = r"""
WITH phrases(phrase, label) AS (
    VALUES ('gnu general public license ', 'gpl'), ('apache license ', 'apache'), ('cc by ', 'cc-by'),
           ('mit license ', 'mit')),
texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body,
           regexp_extract_all(body, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(words) || ' ' AS word, generate_subscripts(words, 1) - 1 AS place FROM texts),
onward AS (
    SELECT doc_id, place, concat(word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS four
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
found AS (SELECT doc_id, place, label FROM onward JOIN phrases ON starts_with(four, phrase))
SELECT doc_id, max(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id) GROUP BY doc_id"""

CONVERSATION_ERRORS_SQL = r"""
WITH turns AS (SELECT conv_id, turn, coalesce(role, ' ') AS role, coalesce(text, ' ') AS text FROM conversations),
judged AS (
    SELECT conv_id, turn,
           lag(role[1]) OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, role, text) || role[1] AS neighbors,
           CASE WHEN NOT regexp_matches(text, '[^\x20\x09-\x0D]') THEN 'blank'
                WHEN row_number() OVER (PARTITION BY conv_id, role, text) > 1 THEN 'duplicate'
                WHEN NOT regexp_matches(text, '[.!?][\x20\x09-\x0D]*$') THEN 'truncated' END AS fault
    FROM turns)
SELECT conv_id, coalesce(max(turn) - min(turn) + 1 - count(DISTINCT turn), 0) AS gaps,
       count(*) FILTER (fault = 'blank') AS blank, count(*) FILTER (fault = 'duplicate') AS duplicate,
       count(*) FILTER (fault = 'truncated') AS truncated,
       count(*) FILTER (neighbors NOT IN ('su', 'ua', 'au')) AS illegal
FROM judged GROUP BY conv_id"""

# Water-filling allocation: sources reach their cap in order of size / weight. Each candidate for the first uncapped
# source implies a level (words per unit of weight), and the correct level is the maximum.
SOURCE_TARGETS_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [3, 1, 2][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sized GROUP BY source),
guesses AS (
    SELECT (2 * sum(source_size) OVER rest - 0.5 * sum(source_size) OVER ()) / sum(weight) OVER rest AS level
    FROM sources WINDOW rest AS (ORDER BY source_size / weight DESC))
SELECT doc_id, size, source_size, least(2 * source_size, weight * (SELECT max(level) FROM guesses))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source"""

GRID_DEVIATIONS_SQL = """
WITH grid AS (
    SELECT vec_id, [floor(256 * entry::DOUBLE)::BIGINT FOR entry IN embedding] AS x FROM embeddings
    WHERE len([entry FOR entry IN embedding IF isfinite(entry)]) = len(embedding)),
sums AS (
    SELECT place, sum(entry) AS total, count(*) AS n
    FROM (SELECT unnest(x) AS entry, generate_subscripts(x, 1) AS place FROM (SELECT DISTINCT x FROM grid))
    GROUP BY place)
SELECT vec_id, n, sum((n * x[place] - total) * (n * x[place] - total))::BIGINT AS deviation
FROM grid JOIN sums ON place <= len(x) GROUP BY vec_id, n"""
