-- Calls and failures in half-hour windows that start ten minutes apart.
WITH windowed AS (
    SELECT *,
           time_bucket(INTERVAL 10 MINUTES, fetched_at) - to_minutes(unnest([0, 10, 20]))
               AS window_start
    FROM lookup_responses
)
SELECT window_start, count(*) AS call_count,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failed_count,
       avg(elapsed_ms) AS average_elapsed_ms,
       call_count >= 10 AND 5 * failed_count >= call_count AS alert
FROM windowed
GROUP BY window_start
