SELECT kind, duration, scenario, count(*) AS row_count, count(val) AS val_count,
       min(val) FILTER (isfinite(val)) AS min_val, max(val) FILTER (isfinite(val)) AS max_val
FROM stored_facts GROUP BY ALL
