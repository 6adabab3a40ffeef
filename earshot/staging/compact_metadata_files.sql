-- The loaded documents, as read back from their shards.
SELECT collection_id, metadata ->> 'collectionName' AS collection_name, artist_name,
       len(list_distinct(json_keys(metadata)))::INTEGER AS field_count, metadata AS document
FROM load_staged_documents
