-- The missing and empty values of each source column.
SELECT table_name, column_name, count(*) FILTER (counted) AS row_count,
       count(*) FILTER (counted AND value IS NULL) AS missing_count,
       count(*) FILTER (value = '') AS empty_count,
       column_name IN ('podcast_id', 'itunes_id') AS is_required,
       NOT (is_required AND missing_count > 0) AS passed
FROM source_values
GROUP BY table_name, column_name
