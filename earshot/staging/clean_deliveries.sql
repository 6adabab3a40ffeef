-- The review feed, cleaned, parsed and filtered like the source reviews.
WITH cleaned AS (
    SELECT delivery_id, received_at, rating,
           regexp_replace(
               replace(regexp_replace(COLUMNS(* EXCLUDE (delivery_id, received_at, rating)),
                                      '[^\x00-\x7F]|[\\\r]', '', 'g'), ';', ','),
               '[\t\n]', '. ', 'g')
    FROM review_feed
), parsed AS (
    SELECT delivery_id, received_at, podcast_id, title, content, rating, author_id,
           try_cast(regexp_extract(
               CASE WHEN created_at NOT LIKE '0000%' THEN created_at END,
               '^(\d{4}-\d\d-\d\d($|[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?))'
                   || '(Z|[+-]\d\d:\d\d)?$',
               1) AS TIMESTAMP) AS created_at
    FROM cleaned
)
SELECT * FROM parsed WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(rating)
