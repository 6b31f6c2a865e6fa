SELECT file_name, coalesce(sum(strlen(line_text) + 1), 0)::BIGINT AS file_size, kind, duration, scenario
FROM listed_files LEFT JOIN result_lines USING (file_id)
GROUP BY ALL
