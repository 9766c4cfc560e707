SELECT try_cast(regexp_extract(tor_f_scale, '^E?F([0-5])$', 1) AS INT) AS rating, decade,
       count(*) AS events, sum(deaths)::BIGINT AS deaths, sum(damage)::BIGINT AS damage,
       count(miles) AS measured, quantile_cont(miles, 0.5) AS median_length, quantile_cont(miles, 0.9) AS p90_length
FROM (SELECT *, CASE WHEN isfinite(tor_length) AND tor_length >= 0 THEN tor_length END AS miles
      FROM latest_events WHERE event_type = 'Tornado' AND begin_at IS NOT NULL)
GROUP BY ALL
