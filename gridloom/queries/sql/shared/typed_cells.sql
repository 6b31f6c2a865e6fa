-- The cells of sound files, with their column's class, their numeric value and their line's time.
SELECT *,
       CASE WHEN type_class = 'boolean' THEN (lower(cell) = 'true')::DOUBLE ELSE number END AS val
FROM (
    SELECT c.*, kind, duration, scenario,
           CASE WHEN bool_and(coalesce(regexp_full_match(cell, ' *[+-]?\d+ *'), false)) OVER down
                    THEN 'integer'
                WHEN bool_and(cell IS NULL OR number IS NOT NULL) OVER down THEN 'float'
                WHEN bool_and(cell IS NULL OR lower(cell) IN ('true', 'false')) OVER down THEN 'boolean'
                ELSE 'text' END AS type_class,
           TIMESTAMP '2019-01-01' + to_microseconds(round(1e6 * max(
               CASE WHEN kind = 'timeseries' AND column_name = 'Time' THEN number END
           ) OVER across)::BIGINT) AS ts
    FROM raw_cells c JOIN judged_files USING (file_id)
    WHERE fault IS NULL
    WINDOW down AS (PARTITION BY file_id, column_no), across AS (PARTITION BY file_id, row_no)
)
