-- The last loaded reading of each series and time, if it is finite.
SELECT * FROM timeseries_facts
QUALIFY isfinite(val) AND row_number() OVER (
    PARTITION BY scenario_id, component, zone_name, parameter_name, ts ORDER BY reading_id DESC
) = 1
