SELECT min(reading_id) AS reading_id, ts, component, zone_name, parameter_name, val, scenario_id,
       count(*) AS copies,
       count(*) OVER (PARTITION BY scenario_id, component, zone_name, parameter_name, ts) > 1 AS in_conflict
FROM timeseries_facts
GROUP BY ts, component, zone_name, parameter_name, val, scenario_id
