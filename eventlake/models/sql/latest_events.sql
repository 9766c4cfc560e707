-- The current record of each event.
SELECT *, (year(begin_at) // 10 * 10)::INT AS decade,
       begin_lat BETWEEN -90 AND 90 AND begin_lon BETWEEN -180 AND 180
           AND NOT (begin_lat = 0 AND begin_lon = 0) AS has_point
FROM event_records
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY source_file DESC, line_no DESC) = 1
