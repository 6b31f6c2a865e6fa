-- The lines of result files that are not blank, as unquoted fields. Row 0 is the header.
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS row_no,
       [CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(content || ';', '("(?:[^"]|"")*"|[^;]*);', 1)] AS fields
FROM (
    SELECT file_id, line_no,
           CASE WHEN line_no = min(line_no) OVER (PARTITION BY file_id)
                THEN regexp_replace(line_text, '^' || chr(65279), '') ELSE line_text END AS content
    FROM result_lines JOIN listed_files USING (file_id)
    WHERE kind <> 'ignored'
)
WHERE NOT regexp_full_match(content, '[ \t]*')
