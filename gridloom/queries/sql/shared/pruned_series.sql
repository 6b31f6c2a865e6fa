-- Each series' status, found by comparing whole lists of cells: sorted, and line by line.
SELECT * EXCLUDE (cells, leftmost, exempt),
       CASE WHEN status = 'duplicate' THEN leftmost END AS duplicate_of
FROM (
    SELECT *, first(series_name) OVER any_order AS leftmost,
           coalesce(exempt, if(row_number() OVER any_order > 1, 'duplicate', 'kept')) AS status,
           coalesce(exempt, if(row_number() OVER same_order > 1, 'duplicate', 'kept')) AS aligned_status
    FROM (
        SELECT s.*, type_class, cells, replace(type_class, 'boolean', 'integer') AS match_class,
               CASE WHEN group_size = 1 OR data_lines = 0 THEN 'kept'
                    WHEN is_constant THEN 'constant' END AS exempt
        FROM folder_series s
        LEFT JOIN (
            SELECT file_id, column_no, type_class,
                   list(coalesce(if(type_class = 'text', cell, val::VARCHAR), '') ORDER BY row_no) AS cells,
                   bool_and(val IS NOT DISTINCT FROM 0) OR bool_and(val IS NOT DISTINCT FROM 1)
                       AS is_constant
            FROM typed_cells GROUP BY ALL
        ) USING (file_id, column_no)
    )
    WINDOW any_order AS (PARTITION BY file_id, group_key, match_class, list_sort(cells) ORDER BY column_no),
           same_order AS (PARTITION BY file_id, group_key, match_class, cells ORDER BY column_no)
)
