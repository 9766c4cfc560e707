WITH counted AS (
    SELECT column_name, nullif(trim(loaded), '') AS value, count(*) AS n
    FROM raw_details UNPIVOT INCLUDE NULLS (
        loaded FOR column_name IN (COLUMNS(* EXCLUDE (source_file, line_no, etl_inserted_at))))
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS "nulls",
       count(value) AS distinct_values,
       min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_rows
FROM counted
GROUP BY column_name
