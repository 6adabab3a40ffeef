-- The advisory, genre and month marts.
WITH members (mart, group_value, itunes_id, rating) AS (
    SELECT 'advisory', advisory_rating, itunes_id, rating FROM described_fact
    UNION ALL
    SELECT 'genre', unnest(list_distinct(genres)), itunes_id, rating FROM described_fact
    UNION ALL
    SELECT 'month', left(created_at::VARCHAR, 7), itunes_id, rating FROM build_review_fact
)
SELECT mart, group_value, count(*) AS review_count, count(DISTINCT itunes_id) AS podcast_count,
       avg(rating) AS average_rating
FROM members
GROUP BY mart, group_value
