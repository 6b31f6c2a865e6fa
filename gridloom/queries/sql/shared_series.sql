SELECT scenario_id, component, zone_name, parameter_name, min(scenario_id) OVER copies AS first_scenario_id,
       count(*) OVER copies AS scenario_count, len(content) AS pair_count
FROM (
    SELECT scenario_id, component, zone_name, parameter_name,
           list_sort(list(DISTINCT concat(ts, ' ', val + 0))) AS content
    FROM timeseries_facts GROUP BY ALL
)
WINDOW copies AS (PARTITION BY component, zone_name, parameter_name, content)
QUALIFY scenario_count > 1
