SELECT state, event_type, m[1] AS m01, m[2] AS m02, m[3] AS m03, m[4] AS m04, m[5] AS m05, m[6] AS m06,
       m[7] AS m07, m[8] AS m08, m[9] AS m09, m[10] AS m10, m[11] AS m11, m[12] AS m12,
       list_sum(m)::BIGINT AS events, list_position(m, list_max(m))::INT AS peak_month
FROM (SELECT *, [coalesce(counts[n], 0)::BIGINT FOR n IN range(1, 13)] AS m
      FROM (SELECT state, event_type, histogram(month(begin_at)) AS counts
            FROM latest_events
            WHERE state IS NOT NULL AND event_type IS NOT NULL AND begin_at IS NOT NULL
            GROUP BY ALL))
