SELECT kind, duration, scenario, list_sort(list(file_name)) AS file_names,
       sum(data_lines)::BIGINT AS data_lines, coalesce(max(items), 0) AS overlap_count
FROM judged_files
LEFT JOIN (
    SELECT kind, duration, scenario, count(*) AS items
    FROM (
        SELECT 'timeseries' AS kind, duration, scenario FROM long_rows WHERE ts IS NOT NULL
        GROUP BY duration, scenario, series_name, ts HAVING count(DISTINCT file_id) > 1
        UNION ALL
        SELECT 'plan', duration, scenario FROM plan_rows
        GROUP BY duration, scenario, component, zone_name, indicator_name HAVING count(DISTINCT file_id) > 1
    )
    GROUP BY ALL
) USING (kind, duration, scenario)
WHERE fault IS NULL
GROUP BY ALL HAVING count(*) > 1
