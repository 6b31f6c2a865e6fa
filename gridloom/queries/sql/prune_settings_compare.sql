SELECT * EXCLUDE (data_lines), series_kept * data_lines AS long_rows
FROM (
    SELECT file_id, remove_duplicates, remove_zeros, f.data_lines, count(status)::INTEGER AS series_total,
           count(*) FILTER (status = 'kept' OR (status = 'constant' AND NOT remove_zeros)
                            OR (status = 'duplicate' AND NOT remove_duplicates))::INTEGER AS series_kept
    FROM (
        SELECT *, unnest([true, true, false, false]) AS remove_duplicates,
               unnest([true, false, true, false]) AS remove_zeros
        FROM judged_files WHERE kind = 'timeseries' AND fault IS NULL
    ) f
    LEFT JOIN pruned_series USING (file_id)
    GROUP BY ALL
)
