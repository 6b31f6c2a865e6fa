-- The facts of both kinds with their run key.
SELECT *
FROM (
    SELECT 'timeseries' AS kind, * RENAME (reading_id AS fact_id, parameter_name AS measure_name)
    FROM timeseries_facts
    UNION ALL BY NAME
    SELECT 'plan' AS kind, * RENAME (plan_id AS fact_id, indicator_name AS measure_name) FROM plan_facts
)
JOIN scenarios USING (scenario_id) JOIN key_ids USING (duration, scenario)
