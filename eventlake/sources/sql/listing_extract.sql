SELECT r.fetch_id, s.name AS source, r.href AS file_name, s.url || r.href AS url, r.modified, r.size_bytes
FROM page_rows r
JOIN source_catalog s ON s.url = r.url AND s.type = 'directory'
WHERE r.cells >= 4 AND r.href <> '' AND r.modified IS NOT NULL
  AND starts_with(r.href, s.prefix)
  AND list_contains([ends_with(r.href, suffix) FOR suffix IN s.suffixes], true)
