WITH taken AS (
    SELECT state, event_type, year(begin_at) AS year FROM latest_events
    WHERE state IS NOT NULL AND event_type IS NOT NULL AND begin_at IS NOT NULL
), counts AS (
    SELECT state, event_type, year, count(taken.year) AS events
    FROM (SELECT DISTINCT state, event_type FROM taken)
    CROSS JOIN (SELECT unnest(generate_series(min(year), max(year))) AS year FROM taken)
    LEFT JOIN taken USING (state, event_type, year)
    GROUP BY ALL
), pairs AS (
    SELECT state, event_type, sum(sign(later.events - earlier.events)) AS signs,
           median((later.events - earlier.events) / (later.year - earlier.year)) AS slope
    FROM counts AS earlier JOIN counts AS later USING (state, event_type)
    WHERE earlier.year < later.year
    GROUP BY ALL
), spreads AS (
    SELECT state, event_type, sum(events * t)::BIGINT AS events,
           (sum(t) * (sum(t) - 1) * (2 * sum(t) + 5) - sum(t * (t - 1) * (2 * t + 5))) / 18 AS variance
    FROM (SELECT state, event_type, events, count(*) AS t FROM counts GROUP BY ALL)
    GROUP BY state, event_type
)
SELECT state, event_type, events, coalesce(signs, 0)::BIGINT AS score, slope,
       CASE WHEN variance = 0 THEN 0 ELSE (score - sign(score)) / sqrt(variance) END AS z,
       CASE WHEN z > 1.96 THEN 'rising' WHEN z < -1.96 THEN 'falling' ELSE 'none' END AS trend
FROM spreads LEFT JOIN pairs USING (state, event_type)
