-- One row per data line of every sound plan file.
SELECT * EXCLUDE (model), split_part(model, '_', 1) AS component,
       CASE WHEN contains(model, '_') THEN model[instr(model, '_') + 1:] ELSE 'Central' END AS zone_name
FROM (
    SELECT file_id, row_no, duration, scenario,
           regexp_replace(coalesce(max(cell) FILTER (column_name = 'Model'), 'nan'),
                          '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS model,
           max(cell) FILTER (column_name = 'Indicator') AS indicator_name,
           max(cell) FILTER (column_name = 'Value') AS raw_val,
           max(val) FILTER (column_name = 'Value') AS val,
           max(cell) FILTER (column_name = 'Unit') AS unit,
           max(cell) FILTER (column_name = 'Alias') AS alias_name,
           coalesce(list_sort(list(column_name || '=' || cell) FILTER (
               cell IS NOT NULL AND column_name NOT IN
                   ('Model', 'Indicator', 'Value', 'Unit', 'Alias', 'Duration', 'Scenario')
           )), []) AS extras
    FROM typed_cells WHERE kind = 'plan'
    GROUP BY file_id, row_no, duration, scenario
)
