SELECT kind, duration, scenario, count(*) AS row_count, count(val) AS val_count,
       min(val) FILTER (isfinite(val)) AS min_val, max(val) FILTER (isfinite(val)) AS max_val,
       coalesce(max(ids), 1) AS id_count
FROM (
    SELECT * FROM stored_facts o
    WHERE scenario_id <> key_id OR NOT EXISTS (
        SELECT 1 FROM folder_facts n
        WHERE n.kind = o.kind AND n.duration = o.duration AND n.scenario = o.scenario
    )
    UNION ALL BY NAME
    SELECT * FROM folder_facts
)
LEFT JOIN (SELECT duration, scenario, count(*) AS ids FROM scenarios GROUP BY ALL) USING (duration, scenario)
GROUP BY ALL
