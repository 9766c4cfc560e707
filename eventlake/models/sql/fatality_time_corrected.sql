WITH typed AS (
    SELECT source_file, line_no, try_cast(fatality_id AS BIGINT) AS fatality_id, fatality_date,
           try_strptime(trim(fatality_date), '%m/%d/%Y %H:%M:%S') AS written,
           try_cast(fat_yearmonth AS INTEGER) AS yearmonth,
           yearmonth || ' ' || try_cast(fat_day AS INTEGER) || ' ' || lpad(nullif(trim(fat_time), ''), 4, '0') AS joined
    FROM raw_fatalities
), times AS (
    SELECT *, CASE WHEN year(written) >= 1000 THEN written END AS from_text,
           CASE WHEN yearmonth BETWEEN 100000 AND 999999
                THEN try_cast(yearmonth // 100 || strftime(written, '-%m-%d %H:%M:%S') AS TIMESTAMP) END AS from_both,
           CASE WHEN regexp_full_match(joined, '\d{6} \d\d? \d{4}') THEN try_strptime(joined, '%Y%m %d %H%M') END AS from_fields
    FROM typed
)
SELECT source_file, line_no, fatality_id, fatality_date, coalesce(from_text, from_both, from_fields) AS died_at,
       CASE WHEN from_text IS NOT NULL THEN 'text' WHEN from_both IS NOT NULL THEN 'both'
            WHEN from_fields IS NOT NULL THEN 'fields' END AS taken_from
FROM times
