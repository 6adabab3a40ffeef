-- The records and ids of each staged data set after each of the two cycles.
WITH asked (cycle_no, id) AS (
    SELECT 1, itunes_id FROM extract_lookup_ids
    UNION
    SELECT 2, itunes_id FROM podcasts_next WHERE itunes_id <> ''
), records (cycle_no, data_set, id) AS (
    SELECT unnest([1, 2]), 'reviews', podcast_id FROM extract_reviews
    UNION ALL
    SELECT unnest([1, 2]), 'categories', podcast_id FROM extract_categories
    UNION ALL
    SELECT 1, 'podcasts', podcast_id FROM extract_podcasts
    UNION ALL
    SELECT 2, 'podcasts', podcast_id FROM clean_next_catalog
    UNION ALL
    SELECT cycle_no, 'podcast_ids', id FROM asked
    UNION ALL
    SELECT cycle_no, 'documents', id
    FROM asked JOIN latest_calls ON id = itunes_id
    WHERE outcome = 'found'
), expected (cycle_no, data_set) AS (
    SELECT cycle_no, unnest(['reviews', 'podcasts', 'categories', 'podcast_ids', 'documents'])
    FROM (VALUES (1), (2)) cycles (cycle_no)
)
SELECT cycle_no, data_set, count(id) AS row_count, count(DISTINCT id) AS id_count
FROM expected LEFT JOIN records USING (cycle_no, data_set)
GROUP BY cycle_no, data_set
