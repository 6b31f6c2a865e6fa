SELECT duration, row_number() OVER by_cost::INTEGER AS rank_no, scenario_id, scenario,
       val AS total_cost, val - min(val) OVER by_cost AS extra_cost
FROM entries JOIN scenarios USING (scenario_id)
WHERE indicator_name = 'Total cost' AND component = 'System' AND zone_name = 'Central' AND isfinite(val)
WINDOW by_cost AS (PARTITION BY duration ORDER BY val, scenario_id)
QUALIFY rank_no <= 10
