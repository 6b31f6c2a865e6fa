SELECT kind, duration, scenario, count(DISTINCT file_id) AS file_count, count(*) AS incoming_rows,
       load_action,
       (SELECT count(*) FROM stored_facts o WHERE o.kind = d.kind AND o.scenario_id = d.scenario_id)
           AS outgoing_rows
FROM decided_files d JOIN folder_facts USING (file_id, kind, duration, scenario)
WHERE load_action <> 'skip'
GROUP BY kind, duration, scenario, load_action, scenario_id
