-- The dimension after the next run's rows are merged in.
WITH unchanged AS (
    SELECT * FROM next_dimension INTERSECT SELECT * FROM build_podcast_dimension
)
SELECT *,
       CASE WHEN itunes_id IN (SELECT itunes_id FROM unchanged) THEN 'unchanged'
            WHEN itunes_id IN (SELECT itunes_id FROM build_podcast_dimension) THEN 'updated'
            ELSE 'inserted' END AS action
FROM next_dimension
UNION ALL
SELECT *, 'retained' FROM build_podcast_dimension ANTI JOIN next_dimension USING (itunes_id)
