SELECT file_id, column_no, column_name AS series_name, type_class, count(*) AS cell_count,
       count(*) - count(cell) AS gap_count, count(cell) - count(val) AS text_count,
       min(val) FILTER (isfinite(val)) AS min_val, max(val) FILTER (isfinite(val)) AS max_val
FROM typed_cells
WHERE kind = 'timeseries' AND column_name <> 'Time'
GROUP BY ALL
