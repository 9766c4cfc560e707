SELECT event_id, source_file, line_no, episode_id, state, year, event_type, begin_at, deaths, injuries,
       damage, releases, first_loaded_at
FROM latest_events
JOIN (SELECT event_id, count(DISTINCT source_file) AS releases, min(etl_inserted_at) AS first_loaded_at
      FROM staged_details GROUP BY ALL) USING (event_id)
