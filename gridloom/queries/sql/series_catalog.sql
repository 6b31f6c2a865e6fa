SELECT file_id, column_no, series_name, component, zone_name, parameter_name, group_key, group_size
FROM folder_series
