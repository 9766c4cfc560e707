-- Every table row of the pages that were served. Of the entities, it knows &amp; and &nbsp;.
WITH table_rows AS (
    SELECT fetch_id, url, unnest(regexp_extract_all(html, '(?is)<tr\b[^>]*>(.*?)</tr>', 1)) AS content
    FROM listing_pages
    WHERE status = 200
), split AS (
    SELECT fetch_id, url,
           regexp_extract_all(content, '(?is)<td\b[^>]*>(.*?)</td>', 1) AS cells,
           [regexp_replace(replace(regexp_replace(cell, '<[^>]*>', '', 'g'), '&nbsp;', ' '), '^\s+|\s+$', '', 'g')
            FOR cell IN cells] AS texts,
           regexp_extract(cells[1], '(?is)<a\b[^>]*>') AS link
    FROM table_rows
)
SELECT fetch_id, url, len(cells) AS cells,
       replace(trim(regexp_extract(link, '(?i)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s>]+)', 1), '"'''), '&amp;', '&') AS href,
       try_strptime(texts[2], '%Y-%m-%d %H:%M') AS modified,
       coalesce(CASE WHEN regexp_full_match(texts[3], '[0-9]+') THEN try_cast(texts[3] AS BIGINT) END, 0) AS size_bytes
FROM split
