-- The authors with several reviews of one podcast.
SELECT podcast_id, author_id, count(*) AS row_count,
       count(DISTINCT (title, content, rating, created_at)) AS version_count,
       row_count - version_count AS exact_repeats,
       min(created_at) AS first_review_at, max(created_at) AS last_review_at,
       count(DISTINCT rating) > 1 AS rating_changed
FROM extract_reviews
GROUP BY podcast_id, author_id
HAVING count(*) > 1
