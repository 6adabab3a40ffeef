-- The clean reviews whose podcast isn't staged, and why.
WITH known AS (
    SELECT regexp_replace(
               replace(regexp_replace(podcast_id, '[^\x00-\x7F]|[\\\r]', '', 'g'), ';', ','),
               '[\t\n]', '. ', 'g') AS podcast_id
    FROM podcasts
)
SELECT *,
       if(podcast_id IN (SELECT podcast_id FROM known), 'podcast_dropped', 'podcast_unknown')
           AS reason
FROM extract_reviews ANTI JOIN extract_podcasts USING (podcast_id)
