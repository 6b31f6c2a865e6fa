SELECT scenario_id, component, zone_name, parameter_name, grain, period_start, count(*) AS point_count,
       avg(val) AS mean_val, min(val) AS min_val, max(val) AS max_val,
       arg_min(val, ts) AS first_val, arg_max(val, ts) AS last_val
FROM (
    SELECT *, unnest(['day', 'month', 'all']) AS grain,
           unnest([ts::DATE, date_trunc('month', ts)::DATE, NULL]) AS period_start
    FROM points
)
GROUP BY ALL
