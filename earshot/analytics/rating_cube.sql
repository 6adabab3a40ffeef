-- Ratings for every subset of explicitness, genre and country.
SELECT grouping(explicitness, primary_genre, country)::INTEGER AS rolled_up,
       explicitness, primary_genre, country, count(*) AS review_count,
       count(DISTINCT itunes_id) AS podcast_count, avg(rating) AS average_rating
FROM described_fact
GROUP BY CUBE (explicitness, primary_genre, country)
HAVING count(*) > 0
