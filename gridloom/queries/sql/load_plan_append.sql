SELECT scenario_id, duration, scenario, component, zone_name, measure_name AS indicator_name,
       val, unit, alias_name
FROM facts_after_staged WHERE kind = 'plan'
