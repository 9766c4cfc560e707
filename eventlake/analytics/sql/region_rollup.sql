SELECT CASE grouping(state, year, event_type) WHEN 0 THEN 'type' WHEN 1 THEN 'year' WHEN 3 THEN 'state'
            ELSE 'all' END AS level,
       state, year, event_type, count(*) AS events, count(DISTINCT episode_id) AS episodes,
       coalesce(sum(deaths), 0)::BIGINT AS deaths, coalesce(sum(injuries), 0)::BIGINT AS injuries,
       coalesce(sum(damage), 0)::BIGINT AS damage
FROM latest_events
GROUP BY ROLLUP (state, year, event_type)
