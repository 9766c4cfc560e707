SELECT episode_id, count(*) AS events,
       count(DISTINCT state_fips || ' ' || cz_fips || ' ' || cz_type) AS areas,
       list_sort(list_distinct(list(event_type))) AS event_types,
       min(begin_at) AS begin_at, max(end_at) AS end_at,
       sum(deaths)::BIGINT AS deaths, sum(injuries)::BIGINT AS injuries, sum(damage)::BIGINT AS damage,
       first(event_id ORDER BY e.deaths DESC, e.damage DESC, event_id) AS worst_event_id
FROM latest_events e
WHERE episode_id IS NOT NULL
GROUP BY episode_id
