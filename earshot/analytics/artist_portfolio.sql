-- Podcasts and their reviews, rolled up to the artist.
SELECT artist_name, count(*) AS podcast_count, sum(track_count)::BIGINT AS total_tracks,
       coalesce(sum(n), 0)::BIGINT AS review_count, sum(total) / sum(n) AS average_rating,
       first(itunes_id ORDER BY n DESC, itunes_id) FILTER (n > 0) AS top_itunes_id
FROM build_podcast_dimension
LEFT JOIN (
    SELECT itunes_id, count(*) AS n, sum(rating) AS total FROM build_review_fact GROUP BY itunes_id
) USING (itunes_id)
GROUP BY artist_name
