WITH paused AS (
    SELECT *, date_diff('second', lag(begin_at) OVER (PARTITION BY state ORDER BY begin_at), begin_at) AS pause
    FROM latest_events
    WHERE event_type = 'Tornado' AND state IS NOT NULL AND begin_at IS NOT NULL
)
SELECT state, min(begin_at) AS first_begin, max(begin_at) AS last_begin, count(*) AS events,
       count(DISTINCT cz_fips) AS counties, sum(deaths)::BIGINT AS deaths, sum(damage)::BIGINT AS damage
FROM (SELECT *, count(*) FILTER (pause > 6 * 3600) OVER (PARTITION BY state ORDER BY begin_at) AS run FROM paused)
GROUP BY state, run
HAVING count(*) >= 6
