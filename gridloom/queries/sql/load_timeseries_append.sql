SELECT scenario_id, duration, scenario, ts, component, zone_name, measure_name AS parameter_name, val
FROM facts_after_staged WHERE kind = 'timeseries'
