-- The ids whose last answer is a document about another store id, or about none.
WITH named AS (
    SELECT itunes_id, response_id, document ->> 'collectionId' AS collection_id
    FROM latest_calls
    WHERE outcome = 'found'
)
SELECT *,
       CASE WHEN collection_id IS NULL THEN 'no_id'
            WHEN collection_id IN (SELECT itunes_id FROM extract_lookup_ids) THEN 'other_podcast'
            ELSE 'unlisted_id' END AS mismatch
FROM named
WHERE collection_id IS DISTINCT FROM itunes_id
