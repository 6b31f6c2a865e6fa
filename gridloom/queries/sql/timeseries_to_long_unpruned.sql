SELECT ts + (TIMESTAMP '2030-01-01' - TIMESTAMP '2019-01-01') AS ts, series_name,
       component, zone_name, parameter_name, raw_val, duration, scenario
FROM long_rows
