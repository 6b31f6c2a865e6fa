-- Stored and staged facts together, marked where a replace would remove them.
SELECT *, EXISTS (SELECT 1 FROM staged_facts n WHERE n.kind = o.kind AND n.scenario_id = o.scenario_id)
    AS is_replaced
FROM stored_facts o
UNION ALL BY NAME
SELECT *, false AS is_replaced FROM staged_facts
