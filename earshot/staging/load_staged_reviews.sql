-- The review staging table, without its generated key.
SELECT f[1] AS podcast_id, f[2] AS title, f[3] AS content, try_cast(f[4] AS DOUBLE) AS rating,
       f[5] AS author_id, created_at
FROM loaded_lines
WHERE target = 'reviews'
