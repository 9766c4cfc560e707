WITH periods AS (
    SELECT state, event_id, begin_at, end_at,
           max(end_at) OVER (PARTITION BY state ORDER BY begin_at, event_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to
    FROM latest_events
    WHERE state IS NOT NULL AND begin_at <= end_at
), measured AS (
    SELECT *, greatest(date_diff('second', greatest(begin_at, covered_to), end_at), 0) AS new_seconds,
           (SELECT count(*) FROM periods o
            WHERE o.state = p.state AND p.begin_at BETWEEN o.begin_at AND o.end_at) AS under_way
    FROM periods p
)
SELECT state, count(*) AS events, max(under_way) AS peak_events,
       first(begin_at ORDER BY under_way DESC, begin_at) AS peak_at, sum(new_seconds)::BIGINT AS active_seconds
FROM measured
GROUP BY state
