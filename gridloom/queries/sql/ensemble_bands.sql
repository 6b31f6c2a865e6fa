SELECT * EXCLUDE (ordered), ordered[1] AS min_val, ordered[(scenario_count + 9) // 10] AS p10,
       ordered[(scenario_count + 1) // 2] AS p50, ordered[(9 * scenario_count + 9) // 10] AS p90,
       ordered[-1] AS max_val
FROM (
    SELECT duration, component, zone_name, parameter_name, ts, count(*) AS scenario_count,
           list(val ORDER BY val) AS ordered
    FROM points JOIN scenarios USING (scenario_id) GROUP BY ALL
)
