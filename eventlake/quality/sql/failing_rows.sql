WITH tested AS (
    SELECT unnest(['event_id', 'begin_date_time', 'event_type']) AS column_name, source_file, line_no,
           unnest([r.event_id, r.begin_date_time, r.event_type]) AS raw_value,
           unnest([s.event_id IS NULL, s.begin_date_time IS NULL, s.event_type IS NULL]) AS fails
    FROM raw_details r
    JOIN (SELECT DISTINCT * FROM staged_details) s USING (source_file, line_no)
)
SELECT * EXCLUDE (fails), CASE WHEN trim(raw_value) <> '' THEN 'unreadable' ELSE 'blank' END AS reason
FROM tested
WHERE fails
