-- The store ids that have deliveries but no dimension row.
SELECT itunes_id, count(DISTINCT delivery_id) AS waiting_count,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM clean_deliveries JOIN clean_next_catalog USING (podcast_id)
WHERE itunes_id <> '' AND itunes_id NOT IN (SELECT itunes_id FROM build_podcast_dimension)
GROUP BY itunes_id
