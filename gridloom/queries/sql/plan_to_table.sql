SELECT component, zone_name, indicator_name, raw_val, val, unit, alias_name, extras, duration, scenario
FROM plan_rows
