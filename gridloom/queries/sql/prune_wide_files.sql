SELECT file_id, row_no, list(cell ORDER BY column_name <> 'Time', column_no) AS cells
FROM (
    SELECT file_id, 0 AS row_no, column_no, column_name, column_name AS cell FROM named_columns
    UNION ALL
    SELECT file_id, row_no, column_no, column_name, cell FROM raw_cells
)
JOIN judged_files USING (file_id)
LEFT JOIN pruned_series USING (file_id, column_no)
WHERE kind = 'timeseries' AND fault IS NULL AND (column_name = 'Time' OR status = 'kept')
GROUP BY ALL
