-- Each genre's ten best podcasts by a rating shrunk towards the genre's mean.
WITH rated AS (
    SELECT primary_genre, itunes_id, podcast_title AS title, count(*) AS review_count,
           avg(rating) AS average_rating,
           (sum(rating) + 20 * (sum(sum(rating)) OVER genre / sum(count(*)) OVER genre))
               / (count(*) + 20) AS weighted_rating
    FROM described_fact
    WHERE primary_genre IS NOT NULL
    GROUP BY primary_genre, itunes_id, podcast_title
    WINDOW genre AS (PARTITION BY primary_genre)
)
SELECT primary_genre,
       row_number() OVER (
           PARTITION BY primary_genre
           ORDER BY weighted_rating DESC, review_count DESC, itunes_id)::INTEGER AS place,
       itunes_id, title, review_count, average_rating, weighted_rating
FROM rated
QUALIFY place <= 10
