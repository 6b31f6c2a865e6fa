-- The staged rows within the limits, with the ids that a load of just their kind gives them.
SELECT *, coalesce(
    key_id,
    (SELECT coalesce(max(scenario_id), 0) FROM scenarios)
        + dense_rank() OVER (PARTITION BY kind, key_id IS NULL ORDER BY duration, scenario)
) AS scenario_id
FROM staged_rows LEFT JOIN key_ids USING (duration, scenario)
WHERE fits
