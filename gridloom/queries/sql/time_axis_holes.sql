WITH neighbours AS (
    SELECT *, lag(ts) OVER (PARTITION BY scenario_id, component, zone_name, parameter_name ORDER BY ts)
                  AS hole_start,
           epoch_us(ts) - epoch_us(hole_start) AS distance
    FROM (SELECT DISTINCT scenario_id, component, zone_name, parameter_name, ts FROM timeseries_facts)
),
steps AS (
    SELECT scenario_id, component, zone_name, parameter_name,
           first(distance ORDER BY times DESC, distance) AS step
    FROM (SELECT * EXCLUDE (ts, hole_start), count(*) AS times FROM neighbours WHERE distance > 0 GROUP BY ALL)
    GROUP BY ALL
)
SELECT scenario_id, component, zone_name, parameter_name, hole_start, ts AS hole_end,
       step / 1e6 AS step_seconds, floor(distance / step + 0.5)::BIGINT - 1 AS missing_steps
FROM neighbours JOIN steps USING (scenario_id, component, zone_name, parameter_name)
WHERE distance > 1.5 * step
