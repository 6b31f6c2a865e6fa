-- The columns of every header, less the filler.
SELECT file_id, kind, column_no::INTEGER AS column_no,
       heading || CASE WHEN repeat_no > 0 THEN '.' || repeat_no ELSE '' END AS column_name
FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, heading ORDER BY column_no) - 1 AS repeat_no
    FROM (
        SELECT file_id, kind, unnest(fields) AS heading, unnest(range(len(fields))) AS column_no
        FROM split_lines JOIN listed_files USING (file_id)
        WHERE row_no = 0
    )
)
WHERE heading <> '' AND heading NOT LIKE 'Unnamed%' AND NOT (kind = 'plan' AND heading ILIKE 'unnamed%')
