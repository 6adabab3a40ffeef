-- A summary of each review file that loads.
SELECT file_name, count(*) AS row_count, count(DISTINCT f[1]) AS podcast_count,
       avg(try_cast(f[4] AS DOUBLE)) AS average_rating, min(created_at) AS first_review_at,
       max(created_at) AS last_review_at
FROM loaded_lines
WHERE target = 'reviews'
GROUP BY file_name
