SELECT s.scenario_id, s.duration, s.scenario, count(*) FILTER (kind = 'timeseries') AS timeseries_rows,
       count(DISTINCT (component, zone_name, measure_name)) FILTER (kind = 'timeseries') AS series_count,
       count(*) FILTER (kind = 'plan') AS plan_rows,
       CASE WHEN timeseries_rows > 0 AND plan_rows > 0 THEN 'complete'
            WHEN timeseries_rows > 0 THEN 'timeseries_only'
            WHEN plan_rows > 0 THEN 'plan_only' ELSE 'empty' END AS status,
       s.scenario_id IN (SELECT key_id FROM key_ids) AS is_key_id
FROM scenarios s LEFT JOIN stored_facts USING (scenario_id)
GROUP BY s.scenario_id, s.duration, s.scenario
