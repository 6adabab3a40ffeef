-- A summary of the reviews of every dimension row.
SELECT itunes_id, d.title, count(rating) AS review_count,
       count(DISTINCT author_id) AS reviewer_count, avg(rating) AS average_rating,
       median(rating) AS median_rating,
       CASE WHEN count(rating) > 1 AND bool_or(isinf(rating)) THEN 'NaN'::DOUBLE
            ELSE stddev_samp(rating) FILTER (isfinite(rating)) END AS rating_stddev,
       min(created_at) AS first_review_at, max(created_at) AS last_review_at
FROM build_podcast_dimension d LEFT JOIN build_review_fact USING (itunes_id)
GROUP BY itunes_id, d.title
