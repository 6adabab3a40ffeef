-- The documents found for the catalog's ids.
SELECT itunes_id, response_id, document, document ->> 'collectionId' AS collection_id,
       document ->> 'artistName' AS artist_name, document ->> 'trackCount' AS track_count_text
FROM extract_lookup_ids JOIN latest_calls USING (itunes_id)
WHERE outcome = 'found'
