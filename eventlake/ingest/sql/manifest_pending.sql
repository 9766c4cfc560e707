SELECT file_name, url, source_name FROM file_tracker WHERE NOT downloaded
