WITH releases AS (
    SELECT *, regexp_replace(file_name, '_c[0-9]{8}', '') AS series
    FROM file_tracker
    WHERE regexp_matches(file_name, '_c[0-9]{8}')
)
SELECT f.source_name, f.file_name, max(n.file_name) AS replaced_by, count(DISTINCT n.file_name) AS newer_releases
FROM releases f
JOIN releases n ON n.source_name = f.source_name AND n.series = f.series AND n.file_name > f.file_name
WHERE n.downloaded
GROUP BY ALL
