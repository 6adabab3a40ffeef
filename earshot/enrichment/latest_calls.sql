-- The last logged call for each store id.
SELECT *
FROM judged_calls
QUALIFY row_number() OVER (PARTITION BY itunes_id ORDER BY fetched_at DESC, response_id DESC) = 1
