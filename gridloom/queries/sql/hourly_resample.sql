SELECT g.*, if(b.ts = hour_ts, b.val,
               b.val + (a.val - b.val) * (epoch_us(hour_ts) - epoch_us(b.ts)) / (epoch_us(a.ts) - epoch_us(b.ts)))
               AS val,
       b.ts <> hour_ts AS is_interpolated
FROM (
    SELECT scenario_id, component, zone_name, parameter_name,
           unnest(generate_series(date_trunc('hour', min(ts)), max(ts), INTERVAL 1 HOUR)) AS hour_ts
    FROM points GROUP BY scenario_id, component, zone_name, parameter_name
) g
ASOF JOIN points b ON b.scenario_id = g.scenario_id AND b.component = g.component
    AND b.zone_name = g.zone_name AND b.parameter_name = g.parameter_name AND hour_ts >= b.ts
ASOF JOIN points a ON a.scenario_id = g.scenario_id AND a.component = g.component
    AND a.zone_name = g.zone_name AND a.parameter_name = g.parameter_name AND hour_ts <= a.ts
