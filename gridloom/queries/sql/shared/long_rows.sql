-- One row per data line and series, before pruning.
SELECT s.*, row_no, ts, cell AS raw_val, val
FROM pruned_series s JOIN typed_cells USING (file_id, column_no)
