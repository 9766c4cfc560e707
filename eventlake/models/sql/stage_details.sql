SELECT * EXCLUDE (source_file, line_no) FROM staged_details
