SELECT source_name, file_name, bytes, count(m.file_name) AS manifest_rows,
       CASE WHEN file_name LIKE '%.partial' THEN 'leftover'
            WHEN count(m.file_name) = 0 THEN 'untracked'
            WHEN count(*) FILTER (downloaded) = 0 THEN 'unmarked'
            WHEN NOT bool_or(size_bytes = bytes) FILTER (size_bytes > 0) THEN 'size_differs'
            ELSE 'ok' END AS status
FROM (SELECT source_name, file_name, octet_length(body) AS bytes FROM landed_files)
LEFT JOIN file_tracker m USING (source_name, file_name)
GROUP BY source_name, file_name, bytes
