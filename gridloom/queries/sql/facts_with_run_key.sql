SELECT kind, fact_id, scenario_id, duration, scenario, ts, component, zone_name, measure_name,
       val, unit, alias_name
FROM stored_facts
