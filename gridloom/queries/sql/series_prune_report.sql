SELECT file_id, column_no, series_name, status, duplicate_of FROM pruned_series
