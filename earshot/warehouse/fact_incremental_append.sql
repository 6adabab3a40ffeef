-- The fact after the feed's monthly loads, without its generated key.
WITH offered AS (
    SELECT p.itunes_id, d.* EXCLUDE (delivery_id, received_at),
           date_trunc('month', min(received_at))::DATE AS added_in
    FROM clean_deliveries d JOIN extract_podcasts p USING (podcast_id)
    GROUP BY ALL
)
SELECT *, NULL::DATE AS added_in FROM build_review_fact
UNION ALL
SELECT *
FROM offered
ANTI JOIN build_review_fact
    USING (itunes_id, podcast_id, title, content, rating, author_id, created_at)
