-- The staged rows of both kinds as they would be stored, and whether each fits the limits.
SELECT * REPLACE (coalesce(component, 'nan') AS component, coalesce(zone_name, 'nan') AS zone_name,
                  coalesce(measure_name, 'nan') AS measure_name),
       CASE WHEN regexp_full_match(raw_val, ' *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity) *', 'i')
            THEN try_cast(trim(raw_val) AS DOUBLE) + 0 END AS val,
       (kind = 'plan' OR ts IS NOT NULL)
           AND greatest(length(duration), length(scenario), length(unit)) <= 50
           AND coalesce(length(alias_name), 0) <= 100
           AND greatest(0, length(component), length(zone_name), length(measure_name))
               <= if(kind = 'plan', 500, 100) AS fits
FROM (
    SELECT 'timeseries' AS kind, * RENAME (parameter_name AS measure_name) FROM staged_series
    UNION ALL BY NAME
    SELECT 'plan' AS kind, * RENAME (indicator_name AS measure_name) FROM staged_plans
)
