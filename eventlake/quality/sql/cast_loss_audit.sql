WITH counted AS (
    SELECT column_name, loaded, count(*) AS n, coalesce(trim(loaded), '') = '' AS is_blank,
           CASE WHEN column_name IN ('episode_id', 'event_id') THEN try_cast(loaded AS BIGINT) IS NOT NULL
                WHEN column_name LIKE '%date_time' THEN try_strptime(trim(loaded), '%d-%b-%y %H:%M:%S') IS NOT NULL
                WHEN regexp_matches(column_name, '(magnitude|length|width|range|lat|lon)$')
                    THEN try_cast(loaded AS DOUBLE) IS NOT NULL
                ELSE try_cast(loaded AS INTEGER) IS NOT NULL END AS is_typed
    FROM raw_details UNPIVOT INCLUDE NULLS (loaded FOR column_name IN (
        episode_id, event_id, begin_yearmonth, begin_day, end_yearmonth, end_day, state_fips, year, cz_fips,
        begin_date_time, end_date_time, injuries_direct, injuries_indirect, deaths_direct, deaths_indirect,
        magnitude, tor_length, tor_width, tor_other_cz_fips, begin_range, end_range,
        begin_lat, begin_lon, end_lat, end_lon))
    GROUP BY column_name, loaded
)
SELECT column_name, coalesce(sum(n) FILTER (is_blank), 0)::BIGINT AS blank,
       coalesce(sum(n) FILTER (is_typed), 0)::BIGINT AS typed,
       coalesce(sum(n) FILTER (NOT is_blank AND NOT is_typed), 0)::BIGINT AS lost,
       first(loaded ORDER BY n DESC, loaded) FILTER (NOT is_blank AND NOT is_typed) AS top_lost_value,
       coalesce(max(n) FILTER (NOT is_blank AND NOT is_typed), 0) AS top_lost_rows
FROM counted
GROUP BY column_name
