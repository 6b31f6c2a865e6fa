-- The facts that the folder offers: its rows as they would be stored, within the limits.
SELECT * FROM (
    SELECT 'timeseries' AS kind, file_id, duration, scenario, ts,
           coalesce(component, 'nan') AS component, coalesce(zone_name, 'nan') AS zone_name,
           coalesce(parameter_name, 'nan') AS measure_name, val, NULL AS unit, NULL AS alias_name,
           column_no, row_no AS line_no
    FROM long_rows WHERE status = 'kept' AND ts IS NOT NULL
    UNION ALL
    SELECT 'plan', file_id, duration, scenario, NULL, component, zone_name,
           coalesce(indicator_name, 'nan'), val, unit, alias_name, 0, row_no
    FROM plan_rows
)
WHERE greatest(length(duration), length(scenario), length(unit)) <= 50
  AND coalesce(length(alias_name), 0) <= 100
  AND greatest(length(component), length(zone_name), length(measure_name)) <= if(kind = 'plan', 500, 100)
