WITH days AS (
    SELECT *, day - lag(day) OVER in_order AS gap, day - (row_number() OVER in_order)::INT AS streak
    FROM (SELECT DISTINCT state, event_type, begin_at::DATE AS day
          FROM latest_events
          WHERE state IS NOT NULL AND event_type IS NOT NULL AND begin_at IS NOT NULL)
    WINDOW in_order AS (PARTITION BY state, event_type ORDER BY day)
)
SELECT state, event_type, count(*) AS event_days, min(day) AS first_day, max(day) AS last_day,
       avg(gap) AS mean_gap_days, max(gap)::INT AS longest_gap_days, max(streak_days)::INT AS longest_streak,
       first(day ORDER BY streak_days DESC, day) AS streak_start
FROM (SELECT *, count(*) OVER (PARTITION BY state, event_type, streak) AS streak_days FROM days)
GROUP BY state, event_type
