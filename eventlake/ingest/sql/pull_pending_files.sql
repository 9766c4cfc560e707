WITH tried AS (
    SELECT m.*,
           CASE WHEN NOT downloaded
                 AND source_name NOT IN ('', '.', '..') AND source_name NOT LIKE '%/%'
                 AND file_name NOT IN ('', '.', '..') AND file_name NOT LIKE '%/%'
                THEN octet_length(r.body) END AS landed_bytes
    FROM file_tracker m
    LEFT JOIN remote_files r USING (url)
), arrived AS (
    SELECT DISTINCT file_name, true AS marked FROM tried WHERE landed_bytes IS NOT NULL
)
SELECT file_name, url, last_modified, source_name, size_bytes, date_discovered,
       coalesce(marked, t.downloaded) AS downloaded,
       CASE WHEN marked THEN TIMESTAMP '2025-03-10 07:00:00' ELSE date_downloaded END AS date_downloaded,
       CASE WHEN landed_bytes IS NOT NULL THEN 'landed' WHEN NOT t.downloaded THEN 'failed' END AS outcome,
       landed_bytes
FROM tried t
LEFT JOIN arrived USING (file_name)
