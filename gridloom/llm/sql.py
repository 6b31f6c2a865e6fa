"""DuckDB statements of what the corpus queries return, where SQL can say it. The tests compare the two."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN generate_series(1, greatest(len(words) - 4, 1))])
               AS shingle
    FROM words WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, coalesce(any_value(n_shingles), 0) AS n_shingles,
       min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reachable LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

PAGES_WITHOUT_BOILERPLATE = r"""
WITH bare AS (
    SELECT page_id,
           nullif(regexp_extract(
               lower(url), '^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)', 1
           ), '') AS host,
           html.regexp_replace(
               '<script\b.*?(</script\s*>|\z)|<style\b.*?(</style\s*>|\z)|<!--.*?(-->|\z)', '', 'gis'
           ).regexp_replace(
               '</?(address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|header|hr|li'
               || '|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^<>]*>', chr(10), 'gi'
           ).regexp_replace('<[a-zA-Z/!][^<>]*>', '', 'g').regexp_replace('\n[[:space:]]+', chr(10), 'g') AS coded
    FROM pages
),
texts AS MATERIALIZED (
    SELECT page_id, host, count(*) OVER (PARTITION BY host) AS total,
           trim(coded, ' ' || chr(10)).replace('&nbsp;', ' ').replace('&lt;', '<').replace('&gt;', '>')
               .replace('&quot;', '"').replace('&#39;', chr(39)).replace('&#x27;', chr(39)).replace('&amp;', '&')
               .string_split(chr(10)) AS lines
    FROM bare
),
lines AS (
    SELECT *, regexp_replace(line, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS content
    FROM (SELECT page_id, host, total, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM texts)
),
judged AS (
    SELECT *, content <> '' AND n_pages >= 4 AND n_pages / total > 0.05 AS dropped
    FROM (SELECT *, count(DISTINCT page_id) OVER (PARTITION BY host, content) AS n_pages FROM lines)
)
SELECT page_id, texts.host,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '') END AS text,
       count(*) FILTER (content <> '') AS n_lines, count(*) FILTER (dropped) AS n_dropped
FROM texts LEFT JOIN judged USING (page_id)
GROUP BY page_id, texts.host
"""
