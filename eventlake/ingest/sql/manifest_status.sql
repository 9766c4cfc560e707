SELECT source_name,
       CASE downloaded WHEN true THEN 'downloaded' WHEN false THEN 'pending' ELSE 'unknown' END AS status,
       count(*) AS files, count(DISTINCT file_name) AS names,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       count(*) FILTER (coalesce(size_bytes, 0) = 0) AS unsized,
       min(date_discovered) AS oldest_discovered, max(date_downloaded) AS last_downloaded
FROM file_tracker
GROUP BY ALL
