-- The second run reads the files whose run has no facts of their kind, or whose reply says to replace.
SELECT kind, nullif(duration, '') AS duration, nullif(scenario, '') AS scenario, ts,
       nullif(component, '') AS component, nullif(zone_name, '') AS zone_name,
       measure_name, raw_val, unit, alias_name
FROM (
    SELECT offered.*,
           loaded.kind IS NULL
               OR coalesce(regexp_full_match(reply, '[\t-\r\x{85}\p{Z}]*[rR][\t-\r\x{85}\p{Z}]*'), false) AS read_again
    FROM (
        SELECT 'timeseries' AS kind, file_id, duration, scenario, ts, component, zone_name,
               parameter_name AS measure_name, raw_val, NULL AS unit, NULL AS alias_name
        FROM long_rows WHERE status = 'kept'
        UNION ALL
        SELECT 'plan', file_id, duration, scenario, NULL, component, zone_name,
               indicator_name, raw_val, unit, alias_name
        FROM plan_rows
    ) offered
    LEFT JOIN (SELECT DISTINCT kind, duration, scenario FROM folder_facts) loaded USING (kind, duration, scenario)
    LEFT JOIN operator_replies USING (file_id)
)
QUALIFY read_again = bool_or(read_again) OVER (PARTITION BY kind)
