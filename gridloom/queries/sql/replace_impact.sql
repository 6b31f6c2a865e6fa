SELECT duration, scenario, component, zone_name, measure_name AS parameter_name,
       count(*) FILTER (old_vals IS NULL) AS added_times, count(*) FILTER (new_vals IS NULL) AS removed_times,
       count(*) FILTER (old_vals <> new_vals) AS changed_times,
       count(*) FILTER (old_vals = new_vals) AS same_times
FROM (
    SELECT duration, scenario, component, zone_name, measure_name, ts,
           list_sort(list(DISTINCT coalesce((val + 0)::VARCHAR, '')) FILTER (is_replaced)) AS old_vals,
           list_sort(list(DISTINCT coalesce((val + 0)::VARCHAR, '')) FILTER (NOT is_replaced)) AS new_vals
    FROM facts_after_staged
    WHERE kind = 'timeseries' AND key_id IS NOT NULL AND (is_replaced OR batch_id IS NOT NULL)
    GROUP BY ALL
)
GROUP BY ALL
