SELECT scenario_id, zone_name, a.component AS component_a, a.parameter_name AS parameter_a,
       b.component AS component_b, b.parameter_name AS parameter_b,
       count(*) AS shared_points, corr(a.val, b.val) AS pearson_r
FROM points a JOIN points b USING (scenario_id, zone_name, ts)
WHERE [a.component, a.parameter_name] < [b.component, b.parameter_name]
GROUP BY ALL
HAVING shared_points >= 12 AND min(a.val) < max(a.val) AND min(b.val) < max(b.val) AND abs(pearson_r) >= 0.95
