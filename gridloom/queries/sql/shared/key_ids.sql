-- Each run key's lowest id.
SELECT duration, scenario, min(scenario_id) AS key_id FROM scenarios GROUP BY ALL
