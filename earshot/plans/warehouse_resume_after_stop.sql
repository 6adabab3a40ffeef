-- The sizes of the six tables of an uninterrupted load.
SELECT 'staged_reviews' AS table_name, count(*) AS row_count, count(DISTINCT podcast_id) AS id_count
FROM extract_reviews
UNION ALL
SELECT 'staged_podcasts', count(*), count(DISTINCT podcast_id) FROM extract_podcasts
UNION ALL
SELECT 'staged_categories', count(*), count(DISTINCT podcast_id) FROM extract_categories
UNION ALL
SELECT 'staged_documents', count(*), count(DISTINCT collection_id) FROM fetch_podcast_metadata
UNION ALL
SELECT 'dimension', count(*), count(DISTINCT itunes_id) FROM fetched_dimension
UNION ALL
SELECT 'fact', count(*), count(DISTINCT itunes_id) FROM build_review_fact
