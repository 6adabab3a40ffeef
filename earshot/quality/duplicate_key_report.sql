-- The ids that occur more than once.
WITH ids (check_name, key_value) AS (
    SELECT 'podcast_id', podcast_id FROM extract_podcasts
    UNION ALL
    SELECT 'itunes_id', itunes_id FROM extract_podcasts
    UNION ALL
    SELECT 'collection_id', collection_id FROM load_staged_documents
)
SELECT check_name, key_value, count(*) AS row_count
FROM ids
WHERE key_value IS NOT NULL
GROUP BY check_name, key_value
HAVING count(*) > 1
