-- Ratings per day and advisory rating, without week-late deliveries.
SELECT r.created_at::DATE AS review_date, d.advisory_rating, count(*) AS review_count,
       avg(r.rating) AS average_rating
FROM clean_deliveries r
JOIN extract_podcasts p ON p.podcast_id = r.podcast_id
JOIN build_podcast_dimension d ON d.itunes_id = p.itunes_id
WHERE r.received_at <= r.created_at + INTERVAL 168 HOURS
GROUP BY ALL
