"""DuckDB reference queries for near-duplicate detection and repeated-line removal. Document ids must be unique."""

SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE
worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1), lambda place: array_to_string(words[place:place + 4], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS MATERIALIZED (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.size + b.size - common)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

TEXTS_WITHOUT_REPEATED_LINES_SQL = """
WITH
split AS (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS place FROM split),
filled AS (SELECT doc_id, place, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines WHERE content != ''),
windows AS (
    SELECT doc_id, place AS opens, lead(place, 2) OVER own AS closes,
           [content, lead(content, 1) OVER own, lead(content, 2) OVER own] AS contents
    FROM filled WINDOW own AS (PARTITION BY doc_id ORDER BY place)
),
later AS (
    FROM windows WHERE closes IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, opens) > 1
),
covered AS (SELECT DISTINCT doc_id, unnest(range(opens, closes + 1)) AS place FROM later),
islands AS (SELECT *, place - row_number() OVER (PARTITION BY doc_id ORDER BY place) AS island FROM covered),
spans AS (SELECT doc_id, {first: min(place)::INT, last: max(place)::INT} AS span FROM islands GROUP BY doc_id, island),
cuts AS (SELECT doc_id, list(span ORDER BY span) AS spans FROM spans GROUP BY doc_id),
kept AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY place) AS rest
    FROM lines ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, IF(text IS NULL, NULL, coalesce(rest, '')) AS text, coalesce(spans, []) AS removed_spans
FROM documents LEFT JOIN kept USING (doc_id) LEFT JOIN cuts USING (doc_id)
"""
