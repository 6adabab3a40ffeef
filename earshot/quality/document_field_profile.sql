-- How many documents hold each top-level field with each type.
WITH fields AS (
    SELECT field.key AS field_name, field.type
    FROM load_staged_documents, json_each(metadata) field
    QUALIFY row_number() OVER (PARTITION BY file_name, field.key ORDER BY field.id DESC) = 1
)
SELECT field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS document_count,
       count(*) / (SELECT count(*) FROM load_staged_documents) AS share
FROM fields
GROUP BY 1, 2
