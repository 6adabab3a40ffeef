-- Each author's activity, mean rating and favourite genre.
WITH favourites AS (
    SELECT author_id, primary_genre AS favourite_genre
    FROM described_fact
    WHERE primary_genre IS NOT NULL
    GROUP BY author_id, primary_genre
    QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY count(*) DESC, primary_genre) = 1
)
SELECT author_id, count(*) AS review_count, count(DISTINCT itunes_id) AS podcast_count,
       avg(rating) AS average_rating, min(created_at) AS first_review_at,
       max(created_at) AS last_review_at, favourite_genre
FROM build_review_fact LEFT JOIN favourites USING (author_id)
GROUP BY author_id, favourite_genre
