SELECT DISTINCT m.source_name, m.file_name, m.last_modified, m.size_bytes AS tracked_bytes,
       s.modified, s.size_bytes AS listed_bytes,
       CASE WHEN m.last_modified IS NULL OR m.size_bytes IS NULL THEN 'unknown'
            WHEN m.size_bytes = s.size_bytes AND s.modified::DATE <> m.last_modified THEN 'date_only'
            WHEN m.size_bytes <> s.size_bytes AND s.modified = m.last_modified::TIMESTAMP THEN 'size_only'
       END AS reason
FROM file_tracker m
JOIN discovered_files s ON s.file_name = m.file_name AND s.source = m.source_name
WHERE s.crawled_at = (SELECT max(crawled_at) FROM discovered_files) AND reason IS NOT NULL
