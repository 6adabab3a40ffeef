-- The clean deliveries with their store id and metadata.
SELECT r.delivery_id, p.itunes_id, r.* EXCLUDE (delivery_id, received_at), d.primary_genre,
       d.advisory_rating
FROM clean_deliveries r
JOIN extract_podcasts p ON p.podcast_id = r.podcast_id
LEFT JOIN build_podcast_dimension d ON d.itunes_id = p.itunes_id
