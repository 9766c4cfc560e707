SELECT fatality_id, f.event_id, fatality_type, fatality_age, fatality_sex, fatality_location,
       fatality_date_time, e.event_id IS NOT NULL AS event_found, episode_id, event_type, state, cz_name,
       begin_at, (fatality_date_time::DATE - begin_at::DATE)::INT AS days_after_begin
FROM latest_fatalities f
LEFT JOIN latest_events e ON e.event_id = f.event_id
