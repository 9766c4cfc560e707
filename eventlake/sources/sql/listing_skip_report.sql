WITH wishes AS (
    SELECT url, prefix, unnest(suffixes) AS suffix FROM source_catalog WHERE type = 'directory'
), judged AS (
    SELECT url, fetch_id,
           CASE WHEN cells < 4 THEN 'few_cells'
                WHEN href = '' THEN 'no_link'
                WHEN modified IS NULL THEN 'bad_time'
                WHEN EXISTS (FROM wishes w
                             WHERE w.url = r.url AND starts_with(href, w.prefix) AND ends_with(href, w.suffix))
                    THEN 'accepted'
                ELSE 'no_source' END AS verdict
    FROM page_rows r
)
SELECT url, verdict, count(*) AS table_rows, count(DISTINCT fetch_id) AS pages FROM judged GROUP BY ALL
