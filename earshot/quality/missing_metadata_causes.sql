-- The fact's store ids that the dimension lacks, and why.
WITH undescribed AS (
    SELECT itunes_id, count(*) AS review_count, max(created_at) AS last_review_at
    FROM build_review_fact ANTI JOIN build_podcast_dimension USING (itunes_id)
    GROUP BY itunes_id
), rejected AS (
    SELECT itunes_id, string_agg(DISTINCT reason, ', ' ORDER BY reason) AS reasons
    FROM dimension_rejects
    GROUP BY itunes_id
)
SELECT itunes_id, review_count, last_review_at,
       CASE WHEN reasons IS NOT NULL THEN 'rejected'
            WHEN itunes_id || '.json' IN (SELECT file_name FROM load_staged_documents)
                THEN 'about_another'
            WHEN itunes_id || '.json' IN (SELECT file_name FROM metadata_files) THEN 'unreadable'
            ELSE 'absent' END AS cause,
       reasons
FROM undescribed LEFT JOIN rejected USING (itunes_id)
