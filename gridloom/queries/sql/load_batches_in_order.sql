WITH sent AS (SELECT * FROM staged_facts JOIN load_batches USING (batch_id)),
replaces AS (
    SELECT DISTINCT kind, scenario_id, sent_at, batch_id FROM sent
    WHERE load_mode = 'replace' OR (load_mode IS NULL AND kind = 'plan')
)
SELECT kind, duration, scenario, batch_id, count(*) AS row_count, count(val) AS val_count,
       min(val) FILTER (isfinite(val)) AS min_val, max(val) FILTER (isfinite(val)) AS max_val
FROM (SELECT * FROM stored_facts UNION ALL BY NAME SELECT * FROM sent) f
WHERE NOT EXISTS (
    SELECT 1 FROM replaces r
    WHERE r.kind = f.kind AND r.scenario_id = f.scenario_id
      AND (f.batch_id IS NULL OR r.sent_at > f.sent_at OR (r.sent_at = f.sent_at AND r.batch_id > f.batch_id))
)
GROUP BY ALL
