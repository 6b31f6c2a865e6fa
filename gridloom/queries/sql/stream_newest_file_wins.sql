SELECT kind, duration, scenario, file_id, row_count, val_count
FROM (SELECT file_id, count(*) AS row_count, count(val) AS val_count FROM folder_facts GROUP BY ALL)
JOIN listed_files USING (file_id)
QUALIFY row_number() OVER (PARTITION BY kind, duration, scenario ORDER BY modified_at DESC, file_id DESC) = 1
