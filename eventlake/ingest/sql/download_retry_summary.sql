WITH attempts AS (
    SELECT *, count(*) FILTER (ok) OVER (PARTITION BY source_name, file_name
                                         ORDER BY attempted_at, attempt_id) AS successes_so_far
    FROM (SELECT DISTINCT * FROM download_log)
)
SELECT source_name, file_name, count(*) AS attempts, count(*) FILTER (NOT ok) AS failures,
       count(*) FILTER (successes_so_far = 0) AS failures_before_success,
       min(attempted_at) FILTER (ok) AS first_success_at,
       date_sub('second', min(attempted_at), min(attempted_at) FILTER (ok)) AS wait_seconds,
       last(error ORDER BY attempted_at, attempt_id) FILTER (NOT ok) AS last_error,
       coalesce(sum(bytes) FILTER (NOT ok), 0)::BIGINT AS wasted_bytes
FROM attempts
GROUP BY source_name, file_name
HAVING failures > 0
