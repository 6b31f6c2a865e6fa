SELECT kind, batch_id, duration, scenario, column_name, 'too_long' AS rule_name,
       count(*) AS bad_rows, max(length(content))::INTEGER AS longest
FROM (
    SELECT *,
           unnest(['duration', 'scenario', 'unit', 'alias_name', 'component', 'zone_name',
                   if(kind = 'plan', 'indicator_name', 'parameter_name')]) AS column_name,
           unnest([duration, scenario, unit, alias_name, component, zone_name, measure_name]) AS content,
           unnest([50, 50, 50, 100] || repeat([if(kind = 'plan', 500, 100)], 3)) AS max_length
    FROM staged_rows
)
WHERE length(content) > max_length
GROUP BY ALL
UNION ALL
SELECT kind, batch_id, duration, scenario, 'ts', 'missing', count(*), NULL
FROM staged_rows WHERE kind = 'timeseries' AND ts IS NULL
GROUP BY kind, batch_id, duration, scenario
