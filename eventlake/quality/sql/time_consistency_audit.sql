SELECT DISTINCT source_file, line_no, event_id, begin_at, end_at,
       coalesce(begin_yearmonth || ' ' || begin_day || ' ' || begin_time_hhmm
                <> strftime(begin_at, '%Y%m %-d %H%M'), false) AS begin_differs,
       coalesce(end_yearmonth || ' ' || end_day || ' ' || end_time_hhmm
                <> strftime(end_at, '%Y%m %-d %H%M'), false) AS end_differs,
       coalesce(end_at < begin_at, false) AS ends_before_begin
FROM event_records
WHERE begin_differs OR end_differs OR ends_before_begin
