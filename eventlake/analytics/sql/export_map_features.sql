WITH newest AS (
    FROM staged_locations QUALIFY source_file = max(source_file) OVER (PARTITION BY event_id)
), points AS (
    FROM newest
    WHERE location_index IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
      AND NOT (latitude = 0 AND longitude = 0)
    QUALIFY row_number() OVER (PARTITION BY event_id, location_index ORDER BY line_no DESC) = 1
), tracks AS (
    SELECT event_id, list([longitude, latitude] ORDER BY location_index) AS track FROM points GROUP BY event_id
), visits AS (
    SELECT *, coalesce(track, [
        p FOR p IN [[begin_lon, begin_lat], [end_lon, end_lat]]
        IF abs(p[1]) <= 180 AND abs(p[2]) <= 90 AND NOT (p[1] = 0 AND p[2] = 0)
    ]) AS visited
    FROM latest_events LEFT JOIN tracks USING (event_id)
), shapes AS (
    SELECT *, [visited[n] FOR n IN generate_series(1, len(visited)) IF n = 1 OR visited[n] <> visited[n - 1]] AS positions
    FROM visits
)
SELECT event_id, state_fips, event_type, begin_at, deaths, damage, event_narrative,
       CASE WHEN len(positions) > 1 THEN 'LineString' WHEN len(positions) = 1 THEN 'Point' END AS geometry_type,
       [p[1] FOR p IN positions] AS lons, [p[2] FOR p IN positions] AS lats
FROM shapes
