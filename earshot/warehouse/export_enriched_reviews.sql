-- Every fact row with its podcast's metadata and categories.
SELECT f.*, year(f.created_at)::INTEGER AS review_year, d.itunes_id IS NOT NULL AS has_metadata,
       d.title AS podcast_title, d.artist_name, d.primary_genre, d.advisory_rating, d.track_count,
       coalesce(c.labels, []) AS categories
FROM build_review_fact f
LEFT JOIN build_podcast_dimension d ON d.itunes_id = f.itunes_id
LEFT JOIN (
    SELECT podcast_id, list_sort(list(DISTINCT category)) AS labels
    FROM extract_categories
    GROUP BY podcast_id
) c ON c.podcast_id = f.podcast_id
