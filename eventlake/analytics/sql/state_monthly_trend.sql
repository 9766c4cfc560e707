WITH dated AS (
    SELECT state, date_trunc('month', begin_at)::DATE AS month, damage
    FROM latest_events
    WHERE state IS NOT NULL AND begin_at IS NOT NULL
), calendar AS (
    SELECT state, unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM dated))::DATE AS month
    FROM (SELECT DISTINCT state FROM dated)
)
SELECT *, CASE WHEN count(*) OVER rolling = 12 THEN sum(events) OVER rolling END::BIGINT AS events_12m,
       lag(events, 12) OVER (PARTITION BY state ORDER BY month) AS events_year_before
FROM (SELECT state, month, count(damage) AS events, coalesce(sum(damage), 0)::BIGINT AS damage
      FROM calendar LEFT JOIN dated USING (state, month)
      GROUP BY ALL)
WINDOW rolling AS (PARTITION BY state ORDER BY month ROWS 11 PRECEDING)
