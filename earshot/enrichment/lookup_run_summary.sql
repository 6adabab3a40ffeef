-- Per day of calls: its ids, counted by the outcome of their last call.
WITH last_calls AS (
    SELECT fetched_at::DATE AS run_date, outcome, count(*) OVER daily AS calls
    FROM judged_calls
    WINDOW daily AS (PARTITION BY fetched_at::DATE, itunes_id)
    QUALIFY row_number() OVER (daily ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT run_date, sum(calls)::BIGINT AS call_count, count(*) AS id_count,
       count(*) FILTER (calls > 1) AS repeated_ids,
       count(*) FILTER (outcome = 'found') AS found_ids,
       count(*) FILTER (outcome = 'empty') AS empty_ids,
       count(*) FILTER (outcome = 'error') AS error_ids,
       bool_and(outcome = 'found') AS all_succeeded
FROM last_calls
GROUP BY run_date
