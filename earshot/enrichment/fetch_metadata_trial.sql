-- The outcomes of the first ten ids.
SELECT itunes_id, 'https://lookup.example/lookup?id=' || itunes_id AS request_url,
       coalesce(outcome, 'error') AS outcome, document ->> 'collectionId' AS collection_id
FROM (SELECT * FROM extract_lookup_ids ORDER BY itunes_id LIMIT 10)
LEFT JOIN latest_calls USING (itunes_id)
