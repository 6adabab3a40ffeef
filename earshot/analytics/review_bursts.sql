-- The days with five times a podcast's usual number of reviews.
SELECT d.itunes_id, d.review_date, d.day_count,
       coalesce(sum(p.day_count), 0)::BIGINT AS prior_count, d.reviewer_count,
       d.total / d.day_count AS day_rating, sum(p.total) / sum(p.day_count) AS prior_rating
FROM podcast_days d
LEFT JOIN podcast_days p
    ON p.itunes_id = d.itunes_id AND d.review_date - p.review_date BETWEEN 1 AND 28
WHERE d.day_count >= 10
GROUP BY d.itunes_id, d.review_date, d.day_count, d.reviewer_count, d.total
HAVING 28 * d.day_count >= 5 * prior_count
