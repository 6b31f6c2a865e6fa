WITH present AS (SELECT DISTINCT scenario_id, component, zone_name, parameter_name, ts FROM timeseries_facts)
SELECT scenario_id, component, zone_name, parameter_name,
       count(present.ts) AS present_times, count(*) AS expected_times,
       min(axis.ts) FILTER (present.ts IS NULL) AS first_missing,
       first_missing > max(present.ts) AS cut_short
FROM (SELECT DISTINCT * EXCLUDE (ts) FROM present)
JOIN (SELECT DISTINCT scenario_id, ts FROM present) axis USING (scenario_id)
LEFT JOIN present USING (scenario_id, component, zone_name, parameter_name, ts)
GROUP BY scenario_id, component, zone_name, parameter_name
HAVING present_times < expected_times
