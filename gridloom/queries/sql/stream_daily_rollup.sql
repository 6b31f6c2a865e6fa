SELECT duration, scenario, component, zone_name, measure_name AS parameter_name, ts::DATE AS day_date,
       count(*) AS row_count, count(*) FILTER (isfinite(val)) AS finite_count,
       avg(val) FILTER (isfinite(val)) AS mean_val,
       min(val) FILTER (isfinite(val)) AS min_val, max(val) FILTER (isfinite(val)) AS max_val
FROM staged_rows WHERE ts IS NOT NULL
GROUP BY ALL
