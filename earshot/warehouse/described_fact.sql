-- The fact rows that have a dimension row, with its attributes.
SELECT f.*, d.* EXCLUDE (itunes_id, podcast_id, title), d.title AS podcast_title
FROM build_review_fact f JOIN build_podcast_dimension d ON d.itunes_id = f.itunes_id
