-- The fact, without its generated key.
SELECT p.itunes_id, r.* FROM extract_reviews r JOIN extract_podcasts p USING (podcast_id)
