SELECT *, CASE WHEN event_id IS NULL THEN 'no_id' ELSE 'unknown_event' END AS reason
FROM (SELECT 'fatalities' AS dataset, source_file, line_no, event_id FROM staged_fatalities
      UNION SELECT 'locations', source_file, line_no, event_id FROM staged_locations) child
WHERE NOT EXISTS (FROM staged_details d WHERE d.event_id = child.event_id)
