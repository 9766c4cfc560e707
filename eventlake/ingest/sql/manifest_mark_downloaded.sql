SELECT file_name, url, last_modified, source_name, size_bytes, date_discovered,
       CASE WHEN arrived_at IS NULL THEN m.downloaded ELSE true END AS downloaded,
       coalesce(arrived_at, date_downloaded) AS date_downloaded,
       arrived_at IS NOT NULL AND m.downloaded IS NOT true AS newly_marked
FROM file_tracker m
LEFT JOIN (SELECT file_name, max(attempted_at) AS arrived_at FROM download_log WHERE ok GROUP BY ALL)
USING (file_name)
