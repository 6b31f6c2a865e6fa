WITH RECURSIVE holders AS (
    SELECT scenario_id, dense_rank() OVER (ORDER BY component, zone_name, parameter_name, content) AS input_no
    FROM (
        SELECT scenario_id, component, zone_name, parameter_name,
               list_sort(list(DISTINCT concat(ts, ' ', val + 0))) AS content
        FROM timeseries_facts WHERE parameter_name IN ('Price', 'Flow') AND isfinite(val)
        GROUP BY ALL HAVING min(val) < max(val)
    )
),
reachable AS (
    SELECT scenario_id, scenario_id AS relative FROM scenarios
    UNION
    SELECT r.scenario_id, b.scenario_id
    FROM reachable r JOIN holders a ON a.scenario_id = r.relative JOIN holders b ON b.input_no = a.input_no
)
SELECT scenario_id, min(relative) AS family_id, count(*) AS family_size FROM reachable GROUP BY ALL
