SELECT kind, batch_id, duration, scenario, ts, component, zone_name, measure_name, raw_val,
       unit, alias_name,
       list_filter([
           if(kind = 'timeseries' AND ts IS NULL, 'ts', NULL),
           if(length(duration) > 50, 'duration', NULL),
           if(length(scenario) > 50, 'scenario', NULL),
           if(length(component) > if(kind = 'plan', 500, 100), 'component', NULL),
           if(length(zone_name) > if(kind = 'plan', 500, 100), 'zone_name', NULL),
           if(kind = 'timeseries' AND length(measure_name) > 100, 'parameter_name', NULL),
           if(kind = 'plan' AND length(measure_name) > 500, 'indicator_name', NULL),
           if(length(unit) > 50, 'unit', NULL),
           if(length(alias_name) > 100, 'alias_name', NULL)
       ], lambda name: name IS NOT NULL) AS broken_columns
FROM staged_rows WHERE NOT fits
