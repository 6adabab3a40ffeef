-- Each logged call with its outcome and, if found, its document.
WITH checked AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END AS valid_body FROM lookup_responses
), judged AS (
    SELECT *,
           CASE WHEN valid_body IS NULL THEN 'error'
                WHEN json_type(valid_body, '$.results[0]') = 'OBJECT' THEN 'found'
                ELSE 'empty' END AS outcome
    FROM checked
)
SELECT response_id, itunes_id, fetched_at, outcome,
       CASE WHEN outcome = 'found' THEN json_extract(valid_body, '$.results[0]')::VARCHAR END
           AS document
FROM judged
