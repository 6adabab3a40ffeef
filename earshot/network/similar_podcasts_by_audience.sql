-- Each podcast's five best partners, from a comparison of all pairs.
WITH links AS (
    SELECT podcast_id, author_id, count(*) OVER (PARTITION BY podcast_id) AS audience
    FROM extract_reviews
    GROUP BY podcast_id, author_id
), pairs AS (
    SELECT a.podcast_id, b.podcast_id AS similar_podcast_id, count(*) AS shared_reviewers,
           count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM links a JOIN links b ON a.author_id = b.author_id AND a.podcast_id <> b.podcast_id
    GROUP BY a.podcast_id, b.podcast_id, a.audience, b.audience
    HAVING count(*) >= 2
)
SELECT podcast_id,
       row_number() OVER (
           PARTITION BY podcast_id
           ORDER BY similarity DESC, shared_reviewers DESC, similar_podcast_id)::INTEGER AS place,
       similar_podcast_id, shared_reviewers, similarity
FROM pairs
QUALIFY place <= 5
