WITH incoming AS (SELECT duration, scenario, count(*) AS row_count FROM staged_rows WHERE fits GROUP BY ALL)
SELECT scenario_id, duration, scenario, false AS is_new,
       if(scenario_id = key_id, coalesce(row_count, 0), 0) AS staged_rows
FROM scenarios JOIN key_ids USING (duration, scenario) LEFT JOIN incoming USING (duration, scenario)
UNION ALL
SELECT (SELECT coalesce(max(scenario_id), 0) FROM scenarios) + row_number() OVER (ORDER BY duration, scenario),
       duration, scenario, true, row_count
FROM incoming ANTI JOIN scenarios USING (duration, scenario)
