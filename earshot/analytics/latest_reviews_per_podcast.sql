-- Each podcast's five newest distinct reviews.
SELECT itunes_id,
       row_number() OVER (
           PARTITION BY itunes_id
           ORDER BY created_at DESC, author_id, title, content, rating)::INTEGER AS place,
       created_at, author_id, title, content, rating
FROM (SELECT DISTINCT * EXCLUDE (podcast_id) FROM build_review_fact)
QUALIFY place <= 5
