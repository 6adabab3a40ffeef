-- Each author's deliveries, split wherever more than 30 minutes pass.
WITH gaps AS (
    SELECT *,
           lag(created_at) OVER (PARTITION BY author_id ORDER BY created_at)
               + INTERVAL 30 MINUTES < created_at AS starts
    FROM clean_deliveries
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY author_id ORDER BY created_at) AS session
    FROM gaps
)
SELECT author_id, min(created_at) AS session_start, max(created_at) AS session_end,
       count(*) AS delivery_count, count(DISTINCT podcast_id) AS podcast_count,
       avg(rating) AS average_rating
FROM numbered
GROUP BY author_id, session
