WITH RECURSIVE solved AS (
    SELECT scenario_id, duration, max(val) FILTER (indicator_name = 'Total cost') AS total_cost,
           max(val) FILTER (indicator_name = 'Emissions') AS emissions
    FROM entries JOIN scenarios USING (scenario_id)
    WHERE component = 'System' AND zone_name = 'Central'
    GROUP BY ALL HAVING isfinite(total_cost) AND isfinite(emissions)
),
chains AS (
    SELECT *, 1 AS steps FROM solved
    UNION
    SELECT s.*, steps + 1
    FROM chains c JOIN solved s
      ON s.duration = c.duration AND s.total_cost >= c.total_cost AND s.emissions >= c.emissions
     AND (s.total_cost > c.total_cost OR s.emissions > c.emissions)
)
SELECT scenario_id, duration, total_cost, emissions, max(steps) AS layer_no FROM chains GROUP BY ALL
