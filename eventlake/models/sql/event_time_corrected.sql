SELECT source_file, line_no, event_id, begin_at, end_at,
       coalesce(begin_at <> begin_date_time, false) AS century_fixed,
       date_diff('second', begin_at, end_at) AS duration_seconds,
       CASE upper(cz_timezone) WHEN 'EST' THEN -5 WHEN 'CST' THEN -6 WHEN 'MST' THEN -7 WHEN 'PST' THEN -8
            ELSE try_cast(regexp_extract(cz_timezone, '^[A-Za-z]+([+-]?[0-9]{1,2})$', 1) AS INT)
       END AS utc_offset_hours,
       begin_at - to_hours(utc_offset_hours) AS begin_utc
FROM event_records
