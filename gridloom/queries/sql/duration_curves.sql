SELECT scenario_id, component, zone_name, parameter_name, share_pct::INTEGER AS share_pct,
       ordered[greatest((share_pct * len(ordered) + 99) // 100, 1)] AS val, len(ordered) AS point_count
FROM (
    SELECT scenario_id, component, zone_name, parameter_name, list(val ORDER BY val DESC) AS ordered,
           unnest(range(0, 101, 5)) AS share_pct
    FROM points GROUP BY scenario_id, component, zone_name, parameter_name
)
