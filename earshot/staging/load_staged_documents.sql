-- The document staging table, without its generated key.
WITH checked AS (
    SELECT file_name, CASE WHEN json_valid(metadata) THEN metadata END AS metadata
    FROM metadata_files
    WHERE ends_with(file_name, '.json')
)
SELECT file_name, metadata, metadata ->> 'collectionId' AS collection_id,
       metadata ->> 'artistName' AS artist_name
FROM checked
WHERE json_type(metadata) = 'OBJECT'
