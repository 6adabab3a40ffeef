-- The category staging table.
SELECT f[1] AS podcast_id, f[2] AS category FROM loaded_lines WHERE target = 'categories'
