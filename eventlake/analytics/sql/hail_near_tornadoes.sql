WITH placed AS (
    SELECT event_id, event_type, begin_at, magnitude, radians(begin_lat) AS y, radians(begin_lon) AS x
    FROM latest_events
    WHERE has_point AND begin_at IS NOT NULL
), pairs AS (
    SELECT t.event_id, h.magnitude, date_diff('second', h.begin_at, t.begin_at) AS ahead,
           2 * 6371 * asin(sqrt(sin((t.y - h.y) / 2) ** 2 + cos(t.y) * cos(h.y) * sin((t.x - h.x) / 2) ** 2)) AS km
    FROM placed t
    JOIN placed h ON h.begin_at BETWEEN t.begin_at - INTERVAL 60 MINUTE AND t.begin_at
    WHERE t.event_type = 'Tornado' AND h.event_type = 'Hail'
)
SELECT t.event_id, count(km) AS hail_reports, min(km) AS nearest_km, max(ahead) AS lead_seconds,
       max(p.magnitude) FILTER (isfinite(p.magnitude)) AS max_magnitude
FROM placed t
LEFT JOIN pairs p ON p.event_id = t.event_id AND p.km <= 25
WHERE t.event_type = 'Tornado'
GROUP BY t.event_id
