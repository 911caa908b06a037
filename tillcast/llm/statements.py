"""DuckDB reference queries for some jobs, independent of the Spark code. They read views named after the tables."""

LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, line, place, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
), hosts AS (
    SELECT source, count(*) AS pages FROM documents GROUP BY source
), boilerplate AS (
    SELECT l.source, content
    FROM lines l JOIN hosts h ON l.source IS NOT DISTINCT FROM h.source
    WHERE content != ''
    GROUP BY l.source, content, pages
    HAVING count(DISTINCT doc_id) >= 3 AND count(DISTINCT doc_id) / pages > 0.02
), sifted AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (b.content IS NULL), '') AS text,
           count(*) AS n_lines, count(b.content) AS lines_removed
    FROM lines l LEFT JOIN boilerplate b ON l.source IS NOT DISTINCT FROM b.source AND l.content = b.content
    GROUP BY doc_id
)
SELECT doc_id, source, s.text, coalesce(n_lines, 0)::INTEGER AS n_lines,
       coalesce(lines_removed, 0)::INTEGER AS lines_removed
FROM documents LEFT JOIN sifted s USING (doc_id)
"""

EXACT_GROUPS_SQL = r"""
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (
    SELECT doc_id, content, count(*) OVER (PARTITION BY content) AS group_size,
           first_value(doc_id) OVER (PARTITION BY content ORDER BY length(coalesce(text, '')) DESC, doc_id) AS keep_id
    FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content FROM documents)
)
"""
