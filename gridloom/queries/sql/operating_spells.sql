SELECT scenario_id, component, zone_name, spell_no, min(ts) AS start_ts, max(ts) AS last_ts,
       last(next_ts ORDER BY ts) AS stop_ts, count(*) AS point_count, max(val) AS peak_val
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY scenario_id, component, zone_name ORDER BY ts)
        AS spell_no
    FROM (
        SELECT *, lead(ts) OVER series AS next_ts, val > 0 AND lag(val, 1, 0) OVER series <= 0 AS starts
        FROM points WHERE parameter_name = 'Power'
        WINDOW series AS (PARTITION BY scenario_id, component, zone_name ORDER BY ts)
    )
)
WHERE val > 0
GROUP BY ALL
