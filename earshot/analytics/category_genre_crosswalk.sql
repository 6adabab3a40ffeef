-- How each category's podcasts spread over primary genres.
SELECT category, primary_genre, count(DISTINCT itunes_id) AS podcast_count,
       podcast_count / sum(podcast_count) OVER (PARTITION BY category) AS share,
       row_number() OVER (PARTITION BY category ORDER BY podcast_count DESC, primary_genre) = 1
           AS is_best
FROM extract_categories JOIN build_podcast_dimension USING (podcast_id)
WHERE primary_genre IS NOT NULL
GROUP BY category, primary_genre
