WITH sightings AS (
    FROM discovered_files
    WHERE source IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, file_name, crawled_at
                               ORDER BY modified DESC, size_bytes DESC) = 1
), flagged AS (
    SELECT *, (modified, size_bytes) IS DISTINCT FROM
              lag((modified, size_bytes)) OVER (PARTITION BY source, file_name ORDER BY crawled_at) AS begins
    FROM sightings
), numbered AS (
    SELECT *, (sum(begins::INT) OVER (PARTITION BY source, file_name ORDER BY crawled_at))::INT AS version
    FROM flagged
)
SELECT source, file_name, version, modified, size_bytes, min(crawled_at) AS valid_from,
       lead(min(crawled_at)) OVER (PARTITION BY source, file_name ORDER BY version) AS valid_to,
       count(*) AS crawls
FROM numbered
GROUP BY source, file_name, version, modified, size_bytes
