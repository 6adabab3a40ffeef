-- The monthly mart, rebuilt from the final fact.
SELECT date_trunc('month', created_at)::DATE AS review_month, advisory_rating,
       count(*) AS review_count, avg(rating) AS average_rating, max(added_in) AS last_changed_in
FROM fact_incremental_append JOIN build_podcast_dimension USING (itunes_id)
GROUP BY ALL
