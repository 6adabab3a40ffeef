-- Each podcast's rating over its authors' newest votes.
WITH aged AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY podcast_id, author_id ORDER BY created_at DESC, delivery_id DESC) AS age
    FROM clean_deliveries
)
SELECT podcast_id, count(*) FILTER (age = 1) AS reviewer_count,
       avg(rating) FILTER (age = 1) AS average_rating,
       max(created_at) FILTER (age = 1) AS last_review_at,
       count(*) FILTER (age > 1) AS superseded_count
FROM aged
GROUP BY podcast_id
