SELECT file_id, file_name, kind, duration, scenario FROM listed_files
