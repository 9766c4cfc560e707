WITH homes AS (
    SELECT state_fips, cz_type, cz_fips,
           radians(floor(begin_lat) + 0.5) AS y, radians(floor(begin_lon) + 0.5) AS x
    FROM latest_events
    WHERE has_point
    GROUP BY state_fips, cz_type, cz_fips, y, x
    HAVING count(*) >= 2
    QUALIFY row_number() OVER (PARTITION BY state_fips, cz_type, cz_fips ORDER BY count(*) DESC, y, x) = 1
), tried AS (
    SELECT event_id, begin_lat, begin_lon,
           [[begin_lat, begin_lon], [begin_lat, -begin_lon],
            [-begin_lat, begin_lon], [-begin_lat, -begin_lon]] AS readings,
           [2 * 6371 * asin(sqrt(sin((radians(p[1]) - y) / 2) ** 2
                                 + cos(radians(p[1])) * cos(y) * sin((radians(p[2]) - x) / 2) ** 2))
            FOR p IN readings] AS distances,
           list_position([km <= 300 FOR km IN distances], true) AS fitting
    FROM latest_events
    JOIN homes USING (state_fips, cz_type, cz_fips)
    WHERE has_point
)
SELECT event_id, begin_lat, begin_lon, distances[1] AS km_from_home,
       coalesce(['', 'longitude_sign', 'latitude_sign', 'both_signs'][fitting], 'unexplained') AS cause,
       readings[fitting][1] AS repaired_lat, readings[fitting][2] AS repaired_lon
FROM tried
WHERE distances[1] > 300
