-- The series of sound files, with labels and pruning group.
SELECT *, count(*) OVER (PARTITION BY file_id, group_key)::INTEGER AS group_size
FROM (
    SELECT file_id, duration, scenario, data_lines, column_no, column_name AS series_name,
           nullif(regexp_extract(column_name, '^([^_]+)_([^.]+)\.(.+)$', 1), '') AS component,
           nullif(regexp_extract(column_name, '^([^_]+)_([^.]+)\.(.+)$', 2), '') AS zone_name,
           nullif(regexp_extract(column_name, '^([^_]+)_([^.]+)\.(.+)$', 3), '') AS parameter_name,
           CASE WHEN instr(column_name, '_') BETWEEN 1 AND instr(column_name, '.')
                THEN split_part(column_name, '_', 1) ELSE column_name END AS group_key
    FROM named_columns JOIN judged_files USING (file_id, kind)
    WHERE kind = 'timeseries' AND fault IS NULL AND column_name <> 'Time'
)
