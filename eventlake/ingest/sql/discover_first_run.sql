SELECT c.name AS source_name, count(s.file_name) AS files, count(DISTINCT s.file_name) AS names,
       coalesce(sum(s.size_bytes), 0)::BIGINT AS total_bytes, count(*) FILTER (s.size_bytes = 0) AS unsized,
       max(s.modified)::DATE AS newest, count(s.file_name) AS files_after_rerun
FROM source_catalog c
LEFT JOIN listing_extract s ON s.source = c.name
WHERE c.type = 'directory'
GROUP BY c.name
