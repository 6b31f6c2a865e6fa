SELECT ts, component, zone_name, parameter_name, raw_val,
       nullif(duration, '') AS duration, nullif(scenario, '') AS scenario
FROM long_rows WHERE status = 'kept'
