-- The distinct non-empty store ids of the raw catalog.
SELECT DISTINCT itunes_id FROM podcasts WHERE itunes_id <> ''
