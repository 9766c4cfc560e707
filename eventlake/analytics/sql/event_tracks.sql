WITH newest AS (
    FROM staged_locations
    WHERE event_id IS NOT NULL
    QUALIFY source_file = max(source_file) OVER (PARTITION BY event_id)
), points AS (
    FROM newest
    WHERE location_index IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
      AND NOT (latitude = 0 AND longitude = 0)
    QUALIFY row_number() OVER (PARTITION BY event_id, location_index ORDER BY line_no DESC) = 1
), steps AS (
    SELECT *, radians(latitude) AS y, radians(longitude) AS x,
           radians(lag(latitude) OVER track) AS y0, radians(lag(longitude) OVER track) AS x0
    FROM points
    WINDOW track AS (PARTITION BY event_id ORDER BY location_index)
)
SELECT event_id, source_file, count(*) AS points, min(latitude) AS min_lat, max(latitude) AS max_lat,
       min(longitude) AS min_lon, max(longitude) AS max_lon,
       first(location_name ORDER BY location_index) AS first_place,
       last(location_name ORDER BY location_index) AS last_place,
       coalesce(sum(2 * 6371 * asin(sqrt(sin((y - y0) / 2) ** 2 + cos(y) * cos(y0) * sin((x - x0) / 2) ** 2))), 0)
           AS length_km
FROM steps
GROUP BY event_id, source_file
