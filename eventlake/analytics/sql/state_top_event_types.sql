SELECT state, (row_number() OVER (PARTITION BY state ORDER BY damage DESC, events DESC, event_type))::INT AS position,
       event_type, events, damage, damage / nullif(sum(damage) OVER (PARTITION BY state), 0) AS damage_share
FROM (SELECT state, event_type, count(*) AS events, sum(damage)::BIGINT AS damage
      FROM latest_events
      WHERE state IS NOT NULL AND event_type IS NOT NULL
      GROUP BY ALL)
QUALIFY position <= 3
