-- One row per store id of the freshly built star.
SELECT itunes_id, podcast_id, artist_name, advisory_rating, track_count,
       coalesce(review_count, 0) AS review_count, average_rating, last_review_at
FROM fetched_dimension
FULL JOIN (
    SELECT itunes_id, count(*) AS review_count, avg(rating) AS average_rating,
           max(created_at) AS last_review_at
    FROM build_review_fact
    GROUP BY itunes_id
) USING (itunes_id)
