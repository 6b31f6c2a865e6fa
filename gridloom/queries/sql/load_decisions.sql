SELECT * FROM decided_files
