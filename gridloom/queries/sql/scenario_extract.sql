SELECT kind, fact_id, ts, component, zone_name, measure_name, val, unit, alias_name
FROM stored_facts WHERE duration = '1y' AND scenario = 'base'
