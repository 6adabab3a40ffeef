-- Per run and attempt at an id: its calls, first finds and calls for ids already found.
WITH numbered AS (
    SELECT fetched_at::DATE AS run_date, outcome, count(*) OVER earlier AS earlier_calls,
           count(*) FILTER (outcome = 'found') OVER earlier AS earlier_finds
    FROM judged_calls
    WINDOW earlier AS (PARTITION BY fetched_at::DATE, itunes_id ORDER BY fetched_at, response_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT run_date, (earlier_calls + 1)::INTEGER AS attempt_no, count(*) AS call_count,
       count(*) FILTER (outcome = 'found' AND earlier_finds = 0) AS first_finds,
       count(*) FILTER (earlier_finds > 0) AS needless_calls
FROM numbered
GROUP BY run_date, attempt_no
