-- What cleaning does to each text column of the source.
WITH compared AS (
    SELECT *,
           regexp_replace(
               replace(regexp_replace(value, '[^\x00-\x7F]|[\\\r]', '', 'g'), ';', ','),
               '[\t\n]', '. ', 'g') AS cleaned
    FROM source_values
    WHERE column_name <> 'rating'
)
SELECT table_name, column_name, count(value) AS value_count,
       count(*) FILTER (regexp_matches(value, '[^\x00-\x7F]')) AS non_ascii_count,
       count(*) FILTER (regexp_matches(value, '[\\\t\n\r;]')) AS special_count,
       count(*) FILTER (cleaned <> value) AS changed_count,
       count(*) FILTER (cleaned = '' AND value <> '') AS emptied_count,
       coalesce(sum(length(value)), 0)::BIGINT AS chars_before,
       coalesce(sum(length(cleaned)), 0)::BIGINT AS chars_after
FROM compared
GROUP BY table_name, column_name
