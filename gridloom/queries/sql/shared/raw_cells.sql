-- Every cell of every data line; a gap is null.
SELECT *,
       CASE WHEN regexp_full_match(cell, ' *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity) *', 'i')
            THEN try_cast(trim(cell) AS DOUBLE) + 0 END AS number
FROM (
    SELECT file_id, row_no, column_no, column_name,
           CASE WHEN fields[column_no + 1] NOT IN (SELECT marker FROM gap_markers)
                THEN fields[column_no + 1] END AS cell
    FROM split_lines JOIN named_columns USING (file_id)
    WHERE row_no > 0
)
