SELECT d.file_id, d.column_no, d.series_name, d.duplicate_of, count(*) AS differing_lines,
       d.data_lines, min(d.ts) AS first_difference
FROM long_rows d
JOIN long_rows o ON o.file_id = d.file_id AND o.row_no = d.row_no AND o.series_name = d.duplicate_of
WHERE if(d.type_class = 'text', d.raw_val IS DISTINCT FROM o.raw_val, d.val IS DISTINCT FROM o.val)
GROUP BY ALL
