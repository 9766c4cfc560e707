SELECT state, begin_location, count(*) AS approx_events, (sum(count(*)) OVER ())::BIGINT AS total_events
FROM latest_events
WHERE state IS NOT NULL AND begin_location IS NOT NULL
GROUP BY state, begin_location
QUALIFY 1000 * approx_events >= total_events
