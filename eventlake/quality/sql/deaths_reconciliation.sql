SELECT *
FROM (SELECT event_id, state, year,
             coalesce(deaths_direct, 0)::BIGINT AS reported_direct,
             coalesce(deaths_indirect, 0)::BIGINT AS reported_indirect,
             count(*) FILTER (fatality_type = 'D') AS listed_direct,
             count(*) FILTER (fatality_type = 'I') AS listed_indirect,
             count(fatality_id) FILTER (coalesce(fatality_type, '') NOT IN ('D', 'I')) AS listed_other
      FROM latest_events
      LEFT JOIN latest_fatalities USING (event_id)
      GROUP BY ALL)
WHERE reported_direct <> listed_direct OR reported_indirect <> listed_indirect OR listed_other > 0
