SELECT k.kind, count(f.file_id) AS files_found, count(*) FILTER (load_action = 'skip') AS files_skipped,
       count(j.file_id) - count(fault) AS files_processed, count(fault) AS files_rejected,
       coalesce(sum(j.data_lines) FILTER (fault IS NULL), 0)::BIGINT AS data_lines,
       coalesce(sum(o.row_count), 0)::BIGINT AS rows_out
FROM (VALUES ('timeseries'), ('plan'), ('ignored')) k(kind)
LEFT JOIN listed_files f ON f.kind = k.kind
LEFT JOIN decided_files d ON d.file_id = f.file_id
LEFT JOIN judged_files j ON j.file_id = f.file_id AND load_action <> 'skip'
LEFT JOIN (
    SELECT file_id, count(*) AS row_count FROM long_rows WHERE status = 'kept' GROUP BY ALL
    UNION ALL
    SELECT file_id, count(*) FROM plan_rows GROUP BY ALL
) o ON o.file_id = j.file_id
GROUP BY ALL
