SELECT *, 1::BIGINT AS min_rows, row_count >= 1 AS passed
FROM (SELECT 'details' AS dataset, count(*) AS row_count, count(DISTINCT source_file) AS files FROM raw_details
      UNION ALL SELECT 'fatalities', count(*), count(DISTINCT source_file) FROM raw_fatalities
      UNION ALL SELECT 'locations', count(*), count(DISTINCT source_file) FROM raw_locations)
