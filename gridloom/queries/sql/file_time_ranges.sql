SELECT file_id, data_lines, min(ts) AS first_ts, max(ts) AS last_ts,
       data_lines - count(ts) AS missing_times, count(ts) - count(DISTINCT ts) AS repeated_times,
       count(*) FILTER (ts < previous_ts) AS backward_steps
FROM judged_files
LEFT JOIN (
    SELECT file_id, ts, lag(ts) OVER (PARTITION BY file_id ORDER BY row_no) AS previous_ts
    FROM typed_cells WHERE column_name = 'Time' AND ts IS NOT NULL
) USING (file_id)
WHERE kind = 'timeseries' AND fault IS NULL
GROUP BY file_id, data_lines
