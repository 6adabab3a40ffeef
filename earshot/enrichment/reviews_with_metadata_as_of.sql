-- Each delivery with the last document fetched before it was written.
SELECT d.delivery_id, p.itunes_id, d.created_at, d.rating, c.response_id, c.advisory_rating,
       c.primary_genre
FROM clean_deliveries d
JOIN (SELECT DISTINCT podcast_id, itunes_id FROM extract_podcasts) p USING (podcast_id)
LEFT JOIN found_calls c ON c.itunes_id = p.itunes_id AND c.fetched_at <= d.created_at
QUALIFY row_number() OVER (
    PARTITION BY d.delivery_id, p.itunes_id ORDER BY c.fetched_at DESC, c.response_id DESC) = 1
