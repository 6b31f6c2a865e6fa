SELECT ts, series_name, component, zone_name, parameter_name, raw_val, val, duration, scenario
FROM long_rows WHERE status <> 'constant'
