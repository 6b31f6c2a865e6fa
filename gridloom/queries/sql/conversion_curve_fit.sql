SELECT scenario_id, component, zone_name, count(*) AS pair_count, regr_slope(o.val, p.val) AS slope,
       regr_intercept(o.val, p.val) AS intercept,
       CASE WHEN min(o.val) < max(o.val) THEN regr_r2(o.val, p.val) END AS r_squared
FROM points p JOIN points o USING (scenario_id, component, zone_name, ts)
WHERE p.parameter_name = 'Power' AND o.parameter_name = 'Output' AND p.val > 0
GROUP BY ALL HAVING pair_count >= 3 AND min(p.val) < max(p.val)
