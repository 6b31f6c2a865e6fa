-- The last loaded row of each plan entry.
SELECT * FROM plan_facts
QUALIFY row_number() OVER (
    PARTITION BY scenario_id, component, zone_name, indicator_name ORDER BY plan_id DESC
) = 1
