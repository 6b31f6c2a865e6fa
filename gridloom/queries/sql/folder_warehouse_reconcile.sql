WITH offered AS (SELECT * EXCLUDE (file_id, column_no, line_no) FROM folder_facts),
held AS (
    SELECT kind, duration, scenario, ts, component, zone_name, measure_name, val, unit, alias_name
    FROM stored_facts
)
SELECT kind, duration, scenario,
       count(*) FILTER (side = 'folder') AS folder_rows, count(*) FILTER (side = 'stored') AS stored_rows,
       count(*) FILTER (side = 'missing') AS missing_rows, count(*) FILTER (side = 'surplus') AS surplus_rows,
       CASE WHEN stored_rows = 0 THEN 'not_loaded' WHEN folder_rows = 0 THEN 'no_source'
            WHEN missing_rows + surplus_rows = 0 THEN 'equal' ELSE 'differs' END AS status
FROM (
    SELECT 'folder' AS side, * FROM offered
    UNION ALL SELECT 'stored', * FROM held
    UNION ALL SELECT 'missing', * FROM (FROM offered EXCEPT ALL FROM held)
    UNION ALL SELECT 'surplus', * FROM (FROM held EXCEPT ALL FROM offered)
)
GROUP BY kind, duration, scenario
