-- Every result file with its first fault, which is null if it is sound.
SELECT *, CASE fault WHEN 'ragged' THEN ragged WHEN 'bad_time' THEN bad_times ELSE 0 END AS bad_lines
FROM (
    SELECT *,
           CASE WHEN width IS NULL THEN 'empty'
                WHEN ragged > 0 THEN 'ragged'
                WHEN kind = 'timeseries' AND NOT list_contains(header, 'Time') THEN 'no_time'
                WHEN kind = 'timeseries' AND bad_times > 0 THEN 'bad_time'
                WHEN kind = 'plan' AND NOT list_contains(header, 'Model') THEN 'no_model'
                WHEN kind = 'plan' AND list_has_any(header, ['Component', 'Zone']) THEN 'label_clash'
           END AS fault
    FROM (
        SELECT f.*, h.fields AS header, len(h.fields) AS width,
               (SELECT count(*) FROM split_lines l WHERE l.file_id = f.file_id AND l.row_no > 0)
                   AS data_lines,
               (SELECT count(*) FROM split_lines l
                WHERE l.file_id = f.file_id AND len(l.fields) > len(h.fields)) AS ragged,
               (SELECT count(*) FROM raw_cells c
                WHERE c.file_id = f.file_id AND column_name = 'Time' AND cell IS NOT NULL
                  AND NOT coalesce(abs(number) < 7e9, false)) AS bad_times
        FROM listed_files f
        LEFT JOIN split_lines h ON h.file_id = f.file_id AND h.row_no = 0
        WHERE kind <> 'ignored'
    )
)
