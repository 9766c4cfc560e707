WITH placed AS (
    SELECT *, floor(begin_lat / side)::INT AS cell_y, floor(begin_lon / side)::INT AS cell_x
    FROM (SELECT begin_lat, begin_lon, event_type, deaths, damage,
                 unnest([0, 1, 2]) AS zoom, unnest([4, 1, 0.25]::DOUBLE[]) AS side
          FROM latest_events WHERE has_point)
)
SELECT zoom, cell_y, cell_x, count(*) AS events, sum(deaths)::BIGINT AS deaths, sum(damage)::BIGINT AS damage,
       first(event_type ORDER BY alike DESC, event_type) FILTER (event_type IS NOT NULL) AS top_event_type
FROM (SELECT *, count(*) OVER (PARTITION BY zoom, cell_y, cell_x, event_type) AS alike FROM placed)
GROUP BY zoom, cell_y, cell_x
