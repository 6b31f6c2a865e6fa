SELECT ts, series_name, component, zone_name, parameter_name, val, duration, scenario
FROM long_rows WHERE aligned_status = 'kept'
