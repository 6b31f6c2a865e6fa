SELECT k.key_id AS scenario_id, duration, scenario, ids - 1 AS ids_removed,
       count(*) FILTER (kind = 'timeseries') AS timeseries_rows,
       count(*) FILTER (kind = 'timeseries' AND f.scenario_id <> k.key_id) AS timeseries_moved,
       count(*) FILTER (kind = 'plan') AS plan_rows,
       count(*) FILTER (kind = 'plan' AND f.scenario_id <> k.key_id) AS plan_moved
FROM (SELECT duration, scenario, min(scenario_id) AS key_id, count(*) AS ids FROM scenarios GROUP BY ALL) k
LEFT JOIN stored_facts f USING (duration, scenario)
GROUP BY ALL
