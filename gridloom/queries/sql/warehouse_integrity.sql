SELECT kind, count(*) AS row_count, count(*) - count(DISTINCT fact_id) AS repeated_ids,
       count(*) - count(duration) AS orphan_rows,
       count(*) FILTER (too_much OR greatest(length(duration), length(scenario)) > 50) AS over_limit_rows
FROM (
    SELECT 'timeseries' AS kind, reading_id AS fact_id, scenario_id,
           ts IS NULL OR greatest(length(component), length(zone_name), length(parameter_name)) > 100
               AS too_much
    FROM timeseries_facts
    UNION ALL
    SELECT 'plan', plan_id, scenario_id,
           greatest(length(component), length(zone_name), length(indicator_name)) > 500
               OR length(unit) > 50 OR length(alias_name) > 100
    FROM plan_facts
)
LEFT JOIN scenarios USING (scenario_id)
GROUP BY ALL
