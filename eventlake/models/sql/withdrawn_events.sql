SELECT event_id, e.source_file, max(later.source_file) AS newest_file, state, year, event_type, deaths, damage
FROM latest_events e
JOIN (SELECT DISTINCT source_file FROM raw_details) later
  ON regexp_replace(later.source_file, '_c[0-9]{8}', '') = regexp_replace(e.source_file, '_c[0-9]{8}', '')
 AND later.source_file > e.source_file
WHERE regexp_matches(e.source_file, '_c[0-9]{8}') AND regexp_matches(later.source_file, '_c[0-9]{8}')
GROUP BY ALL
