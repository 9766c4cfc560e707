WITH RECURSIVE segments AS (
    FROM latest_events WHERE event_type = 'Tornado'
), links AS (
    SELECT unnest([a.event_id, b.event_id]) AS one, unnest([b.event_id, a.event_id]) AS other
    FROM segments a
    JOIN segments b ON a.end_at = b.begin_at AND a.end_lat = b.begin_lat AND a.end_lon = b.begin_lon
    WHERE b.has_point
), reach AS (
    SELECT event_id, event_id AS reached FROM segments
    UNION
    SELECT event_id, other FROM reach JOIN links ON one = reached
)
SELECT path_id, count(*) AS segments, count(DISTINCT state) AS states,
       min(begin_at) AS begin_at, max(end_at) AS end_at,
       coalesce(sum(tor_length) FILTER (isfinite(tor_length) AND tor_length >= 0), 0) AS length_miles,
       sum(deaths)::BIGINT AS deaths, sum(damage)::BIGINT AS damage
FROM segments
JOIN (SELECT event_id, min(reached) AS path_id FROM reach GROUP BY ALL) USING (event_id)
GROUP BY path_id
