SELECT scenario_id, ts, (epoch_us(ts) - epoch_us(TIMESTAMP '2019-01-01')) / 1e6 AS time_seconds,
       list(val ORDER BY component, zone_name, parameter_name) AS vals
FROM (SELECT DISTINCT scenario_id, component, zone_name, parameter_name FROM timeseries_facts)
JOIN (SELECT DISTINCT scenario_id, ts FROM timeseries_facts) USING (scenario_id)
LEFT JOIN (
    SELECT scenario_id, component, zone_name, parameter_name, ts, last(val ORDER BY reading_id) AS val
    FROM timeseries_facts GROUP BY ALL
) USING (scenario_id, component, zone_name, parameter_name, ts)
GROUP BY scenario_id, ts
