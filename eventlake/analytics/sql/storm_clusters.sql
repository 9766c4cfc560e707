WITH RECURSIVE placed AS (
    SELECT event_id, begin_at, radians(begin_lat) AS y, radians(begin_lon) AS x
    FROM latest_events
    WHERE has_point AND begin_at IS NOT NULL
), neighbours AS (
    SELECT a.event_id AS one, b.event_id AS other
    FROM placed a
    JOIN placed b ON b.begin_at BETWEEN a.begin_at - INTERVAL 30 MINUTE AND a.begin_at + INTERVAL 30 MINUTE
    WHERE 2 * 6371 * asin(sqrt(sin((a.y - b.y) / 2) ** 2 + cos(a.y) * cos(b.y) * sin((a.x - b.x) / 2) ** 2)) <= 20
), reach AS (
    SELECT event_id, event_id AS reached FROM placed
    UNION
    SELECT event_id, other FROM reach JOIN neighbours ON one = reached
)
SELECT event_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY event_id
