-- Genres split from the array's text.
WITH texts AS (
    SELECT file_name, collection_id AS itunes_id,
           CASE WHEN json_type(metadata, '$.genres') = 'ARRAY'
                THEN array_to_string(
                    [genre::VARCHAR FOR genre IN json_extract(metadata, '$.genres[*]')], ', ')
                ELSE metadata ->> 'genres' END AS text
    FROM load_staged_documents
    WHERE collection_id IS NOT NULL
), stripped AS (
    SELECT *, regexp_replace(text, '[\[\]]', '', 'g') AS bare FROM texts
)
SELECT file_name, itunes_id, if(bare = '', [], string_split(bare, ',')) AS genres FROM stripped
