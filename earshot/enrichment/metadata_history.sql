-- The periods in which each podcast's artist, genre and advisory rating held.
WITH marked AS (
    SELECT *,
           [artist_name, primary_genre, advisory_rating] IS DISTINCT FROM
               lag([artist_name, primary_genre, advisory_rating])
                   OVER (PARTITION BY itunes_id ORDER BY fetched_at, response_id) AS starts
    FROM found_calls
), numbered AS (
    SELECT *,
           sum(starts::INTEGER) OVER (PARTITION BY itunes_id ORDER BY fetched_at, response_id)
               AS version_no
    FROM marked
)
SELECT itunes_id, version_no::INTEGER AS version_no, artist_name, primary_genre, advisory_rating,
       min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY itunes_id ORDER BY version_no) AS valid_to,
       count(*) AS response_count
FROM numbered
GROUP BY itunes_id, version_no, artist_name, primary_genre, advisory_rating
