SELECT file_id, column_no, series_name, min(file_id) OVER alike AS first_file_id,
       count(*) OVER alike AS copies
FROM (
    SELECT file_id, column_no, series_name, replace(type_class, 'boolean', 'integer') AS match_class,
           list_sort(list(coalesce(if(type_class = 'text', raw_val, val::VARCHAR), ''))) AS cells
    FROM long_rows GROUP BY ALL
)
WINDOW alike AS (PARTITION BY series_name, match_class, cells)
