SELECT scenario_id, component, zone_name, e.val AS size_mw, count(p.val) AS point_count,
       count(*) FILTER (p.val > e.val) AS points_over,
       avg(p.val) / e.val AS mean_use, max(p.val) / e.val AS peak_use
FROM entries e
LEFT JOIN (SELECT * FROM points WHERE parameter_name = 'Power') p USING (scenario_id, component, zone_name)
WHERE indicator_name = 'Installed size' AND unit = 'MW' AND isfinite(e.val) AND e.val > 0
GROUP BY scenario_id, component, zone_name, e.val
