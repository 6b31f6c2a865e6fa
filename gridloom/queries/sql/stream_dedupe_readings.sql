SELECT DISTINCT duration, scenario, component, zone_name, parameter_name, ts, raw_val FROM staged_series
