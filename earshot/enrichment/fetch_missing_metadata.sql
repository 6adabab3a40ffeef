-- Each id's stored document, or else the outcome of asking for it.
WITH used AS (
    SELECT i.itunes_id,
           if(s.file_name IS NULL, coalesce(c.outcome, 'error'), 'stored') AS outcome,
           if(s.file_name IS NULL, c.response_id, NULL) AS response_id,
           coalesce(s.metadata, c.document) AS document
    FROM extract_lookup_ids i
    LEFT JOIN load_staged_documents s ON s.file_name = i.itunes_id || '.json'
    LEFT JOIN latest_calls c ON c.itunes_id = i.itunes_id
)
SELECT itunes_id, outcome, response_id, document ->> 'collectionId' AS collection_id,
       document ->> 'trackCount' AS track_count_text
FROM used
