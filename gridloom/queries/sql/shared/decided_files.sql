-- Every result file with its load action.
SELECT file_id, kind, duration, scenario, key_id AS scenario_id,
       loaded.kind IS NOT NULL AS already_loaded,
       CASE WHEN loaded.kind IS NULL THEN 'upload'
            WHEN regexp_full_match(reply, '[\t-\r\x{85}\p{Z}]*[rR][\t-\r\x{85}\p{Z}]*') THEN 'replace'
            ELSE 'skip' END AS load_action
FROM listed_files
LEFT JOIN key_ids USING (duration, scenario)
LEFT JOIN (SELECT DISTINCT kind, scenario_id AS key_id FROM stored_facts) loaded USING (kind, key_id)
LEFT JOIN operator_replies USING (file_id)
WHERE kind <> 'ignored'
