SELECT file_id, kind, fault, data_lines, bad_lines FROM judged_files WHERE fault IS NOT NULL
