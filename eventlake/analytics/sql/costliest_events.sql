SELECT state, (row_number() OVER by_cost)::INT AS position, event_id, event_type, cz_name, begin_at, damage,
       sum(damage) OVER by_cost / sum(damage) OVER (PARTITION BY state) AS cumulative_share
FROM latest_events
WHERE state IS NOT NULL AND damage > 0
WINDOW by_cost AS (PARTITION BY state ORDER BY damage DESC, event_id)
QUALIFY position <= 10
