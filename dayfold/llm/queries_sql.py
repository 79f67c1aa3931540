"""DuckDB reference queries for the corpus query columns that SQL can express. The tests compare these columns."""

from dayfold.llm.queries import BLOCKED_SITES

_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')".format
)
_TEXT = "coalesce(text, '')"
_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')".format
_PLAIN_WORDS = (
    rf"regexp_extract_all({_LOWER(_TEXT)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

URL_VERDICTS = f"""
WITH parsed AS (
    SELECT page_id, {_LOWER("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        list_bool_or([ends_with('.' || host, '.' || site) FOR site IN {list(BLOCKED_SITES)}]) AS listed
    FROM pages),
rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/'))
SELECT page_id, p.host, p.path, r.host || r.path AS rule,
    coalesce(r.verdict, if(listed, 'block', 'allow')) AS verdict, listed
FROM parsed p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

QUALITY_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, {_TEXT} AS text, {_WORDS(_TEXT)} AS words,
        list_filter(string_split({_TEXT}, chr(10)), lambda line: len({_WORDS("line")}) > 0) AS lines
    FROM documents),
numbered AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
runs AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS run
    FROM numbered WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
repeated AS (SELECT doc_id, place FROM runs QUALIFY count(run) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS(_LOWER(_TEXT))} AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, shingle FROM (
        SELECT doc_id, place, total, string_agg(word, ' ')
            OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
        FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS total
            FROM texts))
    WHERE place <= greatest(1, total - 3)),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * shared >= 80 * (x.n + y.n - shared)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_PLAIN_WORDS} AS words, least(10, len(words)) AS width FROM benchmark),
windows AS (
    SELECT item_id, width, words[place : place + width - 1] AS run
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM items WHERE width > 0)),
onward AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)),
runs AS (SELECT doc_id, place, width, words[1 : width] AS run FROM onward, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS place
    FROM runs JOIN windows USING (width, run)),
found AS (
    SELECT doc_id, count(DISTINCT place) AS hit, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(found.items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
"""
