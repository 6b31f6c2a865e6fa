SELECT file_id, kind, column_no::INTEGER AS column_no, heading, data_lines,
       count(*) FILTER (fields[column_no + 1] NOT IN (SELECT marker FROM gap_markers)) AS filled_cells
FROM (
    SELECT file_id, kind, data_lines, unnest(header) AS heading, unnest(range(width)) AS column_no
    FROM judged_files WHERE fault IS NULL
)
ANTI JOIN named_columns USING (file_id, column_no)
LEFT JOIN (SELECT * FROM split_lines WHERE row_no > 0) USING (file_id)
GROUP BY file_id, kind, column_no, heading, data_lines
