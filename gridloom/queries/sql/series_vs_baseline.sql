SELECT p.scenario_id, component, zone_name, parameter_name, count(*) AS point_count,
       count(b.val) AS matched_points, avg(abs(p.val - b.val)) AS mean_abs_diff,
       max(abs(p.val - b.val)) AS max_abs_diff, sqrt(avg((p.val - b.val) ** 2)) AS rms_diff
FROM points p
LEFT JOIN (SELECT * FROM points WHERE scenario_id = (SELECT baseline_id FROM baseline)) b
    USING (component, zone_name, parameter_name, ts)
WHERE p.scenario_id IS DISTINCT FROM (SELECT baseline_id FROM baseline)
GROUP BY ALL
