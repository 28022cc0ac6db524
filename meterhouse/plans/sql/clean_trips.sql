SELECT * EXCLUDE (source_file) FROM ${clean_rows_by_file}
