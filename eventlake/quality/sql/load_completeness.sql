WITH loaded AS (
    SELECT source_name, source_file AS file_name, count(*) AS n
    FROM (SELECT 'details' AS source_name, source_file FROM raw_details
          UNION ALL SELECT 'fatalities', source_file FROM raw_fatalities
          UNION ALL SELECT 'locations', source_file FROM raw_locations)
    GROUP BY ALL
), tracked AS (
    SELECT source_name, file_name, bool_or(downloaded IS true) AS marked
    FROM file_tracker
    WHERE source_name IN ('details', 'fatalities', 'locations') AND file_name IS NOT NULL
    GROUP BY ALL
)
SELECT source_name, file_name,
       CASE WHEN n IS NULL THEN 'no_rows' WHEN marked IS NULL THEN 'untracked' ELSE 'unmarked' END AS problem,
       coalesce(n, 0) AS loaded_rows
FROM loaded
FULL JOIN tracked USING (source_name, file_name)
WHERE (marked IS true) <> (n IS NOT NULL)
