-- Podcast ids grouped by chains of shared store ids.
WITH RECURSIVE entries AS (
    SELECT DISTINCT podcast_id, nullif(itunes_id, '') AS itunes_id
    FROM (SELECT * FROM podcasts UNION ALL SELECT * FROM podcasts_next)
    WHERE podcast_id <> ''
), reach (podcast_id, other) AS (
    SELECT podcast_id, podcast_id FROM entries
    UNION
    SELECT r.podcast_id, b.podcast_id
    FROM reach r
    JOIN entries a ON a.podcast_id = r.other
    JOIN entries b ON b.itunes_id = a.itunes_id
)
SELECT r.podcast_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
       count(DISTINCT itunes_id) AS itunes_id_count
FROM reach r JOIN entries e ON e.podcast_id = r.other
GROUP BY r.podcast_id
