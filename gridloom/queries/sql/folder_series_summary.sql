SELECT duration, scenario, component, zone_name, parameter_name, count(*) AS row_count,
       count(val) AS finite_count, min(ts) AS first_ts, max(ts) AS last_ts, max(val) AS peak_val,
       first(ts ORDER BY val DESC, ts NULLS LAST) FILTER (val IS NOT NULL) AS peak_ts
FROM (
    SELECT duration, scenario, coalesce(component, 'nan') AS component,
           coalesce(zone_name, 'nan') AS zone_name, coalesce(parameter_name, 'nan') AS parameter_name,
           ts, if(isfinite(val), val, NULL) AS val
    FROM long_rows WHERE status = 'kept'
)
GROUP BY ALL
