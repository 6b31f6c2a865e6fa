SELECT kind, duration, scenario, ts, component, zone_name, measure_name, val, unit, alias_name
FROM (
    SELECT * FROM stored_facts
    ANTI JOIN (
        SELECT * FROM decided_files SEMI JOIN folder_facts USING (file_id) WHERE load_action = 'replace'
    ) USING (kind, scenario_id)
    UNION ALL BY NAME
    SELECT * FROM folder_facts
    WHERE file_id IN (SELECT file_id FROM decided_files WHERE load_action <> 'skip')
)
