-- Each store id's newest document.
SELECT *
FROM found_calls
QUALIFY row_number() OVER (PARTITION BY itunes_id ORDER BY fetched_at DESC, response_id DESC) = 1
