"""Straightforward DuckDB reference implementations of the corpus query results that can be expressed in SQL."""

_WORDS_CTE = r"""
words AS (
    SELECT doc_id, source, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
)"""

LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM lines
), keys AS (
    SELECT line_key, line_key <> '' AND count(DISTINCT doc_id) >= 10 AS dropped FROM keyed GROUP BY line_key
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM keyed JOIN keys USING (line_key)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE {_WORDS_CTE}, starts AS (
    SELECT doc_id, words, unnest(range(1, greatest(len(words) - 3, 1) + 1)) AS start FROM words WHERE len(words) > 0
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 3], ' ') AS shingle FROM starts
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared
    FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT a, b
    FROM common JOIN sizes AS x ON x.doc_id = a JOIN sizes AS y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.size + y.size - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY ALL
"""
