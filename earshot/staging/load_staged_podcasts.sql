-- The catalog staging table.
SELECT f[1] AS podcast_id, f[2] AS itunes_id, f[3] AS slug, f[4] AS itunes_url, f[5] AS title
FROM loaded_lines
WHERE target = 'podcasts'
