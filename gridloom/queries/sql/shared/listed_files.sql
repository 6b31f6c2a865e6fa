-- The CSV files directly in data/, with kind and run key.
SELECT file_id, file_name, modified_at, kind,
       pieces[1] AS duration, coalesce(pieces[2], 'Unknown') AS scenario
FROM (
    SELECT file_id, modified_at, file_path[6:] AS file_name,
           CASE WHEN ends_with(file_path, '_results_rollinghorizon.csv') THEN 'timeseries'
                WHEN ends_with(file_path, '_results_PLAN.csv') THEN 'plan'
                ELSE 'ignored' END AS kind,
           string_split(regexp_replace(file_path[6:], '_results_(rollinghorizon|PLAN)\.csv$', ''), '_')
               AS pieces
    FROM result_files
    WHERE regexp_full_match(file_path, 'data/[^./][^/]*\.csv')
)
