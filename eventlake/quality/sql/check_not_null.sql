SELECT column_name, checked_rows, failures, failures = 0 AS passed
FROM (SELECT unnest(['event_id', 'begin_date_time', 'event_type']) AS column_name, count(*) AS checked_rows,
             count(*) - unnest([count(event_id), count(begin_date_time), count(event_type)]) AS failures
      FROM staged_details)
