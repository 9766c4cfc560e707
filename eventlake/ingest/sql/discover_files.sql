SELECT m.file_name, m.url, coalesce(s.modified::DATE, m.last_modified) AS last_modified, m.source_name,
       coalesce(s.size_bytes, m.size_bytes) AS size_bytes, m.date_discovered,
       CASE WHEN s.modified IS NULL THEN m.downloaded ELSE false END AS downloaded, m.date_downloaded
FROM (SELECT *, row_number() OVER () AS id FROM file_tracker) m
LEFT JOIN listing_extract s
  ON s.file_name = m.file_name AND s.source = m.source_name
 AND s.size_bytes <> m.size_bytes AND s.modified <> m.last_modified::TIMESTAMP
QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY s.modified DESC, s.size_bytes DESC) = 1
UNION ALL
SELECT file_name, url, modified::DATE, source, size_bytes, TIMESTAMP '2025-03-10 07:00:00', false, NULL
FROM listing_extract s
WHERE NOT EXISTS (FROM file_tracker m WHERE s.file_name = m.file_name AND s.source = m.source_name)
