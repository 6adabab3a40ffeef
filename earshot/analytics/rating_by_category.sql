-- The mean rating and the spread of stars for each category.
SELECT category, count(*) AS review_count, count(DISTINCT podcast_id) AS podcast_count,
       avg(rating) AS average_rating,
       count(*) FILTER (rating = 1) AS stars_1,
       count(*) FILTER (rating = 2) AS stars_2,
       count(*) FILTER (rating = 3) AS stars_3,
       count(*) FILTER (rating = 4) AS stars_4,
       count(*) FILTER (rating = 5) AS stars_5,
       count(*) FILTER (rating NOT IN (1, 2, 3, 4, 5)) AS other_ratings
FROM build_review_fact LEFT JOIN (SELECT DISTINCT * FROM extract_categories) USING (podcast_id)
GROUP BY category
