WITH steps AS (
    SELECT crawled_at, lag(crawled_at) OVER (ORDER BY crawled_at) AS previous
    FROM (SELECT DISTINCT crawled_at FROM discovered_files)
    QUALIFY previous IS NOT NULL
), sightings AS (
    FROM discovered_files
    WHERE source IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, file_name, crawled_at
                               ORDER BY modified DESC, size_bytes DESC) = 1
), later AS (
    FROM steps JOIN sightings USING (crawled_at)
), earlier AS (
    SELECT steps.crawled_at, source, file_name, modified, size_bytes
    FROM steps JOIN sightings ON sightings.crawled_at = steps.previous
)
SELECT crawled_at, source, count(l.modified) AS files,
       count(*) FILTER (e.modified IS NULL) AS appeared,
       count(*) FILTER (l.modified IS NULL) AS vanished,
       count(*) FILTER (l.modified <> e.modified OR l.size_bytes <> e.size_bytes) AS changed
FROM later l
FULL JOIN earlier e USING (crawled_at, source, file_name)
GROUP BY ALL
