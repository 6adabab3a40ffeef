-- The five marts after a refresh under the first catalog and another under the next.
WITH delivered AS (
    SELECT * EXCLUDE (delivery_id, received_at), min(received_at) < '2022-04-30' AS is_early
    FROM clean_deliveries
    ANTI JOIN extract_reviews USING (podcast_id, title, content, rating, author_id, created_at)
    GROUP BY ALL
), staged AS (
    SELECT *, is_early AND podcast_id IN (SELECT podcast_id FROM extract_podcasts) AS paired_early
    FROM (SELECT *, true AS is_early FROM extract_reviews UNION ALL SELECT * FROM delivered)
), final_fact AS (
    SELECT itunes_id, rating, created_at
    FROM staged JOIN extract_podcasts USING (podcast_id)
    WHERE paired_early
    UNION ALL
    SELECT itunes_id, rating, created_at
    FROM staged JOIN clean_next_catalog USING (podcast_id)
    WHERE NOT paired_early
), described AS (
    SELECT * FROM final_fact JOIN dimension_upsert USING (itunes_id)
), members (mart, group_value, id, rating) AS (
    SELECT 'advisory', advisory_rating, itunes_id, rating FROM described
    UNION ALL
    SELECT 'genre', unnest(list_distinct(genres)), itunes_id, rating FROM described
    UNION ALL
    SELECT 'month', left(created_at::VARCHAR, 7), itunes_id, rating FROM final_fact
    UNION ALL
    SELECT 'staged', left(created_at::VARCHAR, 7), podcast_id, rating FROM staged
    UNION ALL
    SELECT 'waiting', left(created_at::VARCHAR, 7), podcast_id, rating
    FROM staged ANTI JOIN clean_next_catalog USING (podcast_id)
    WHERE NOT paired_early
)
SELECT mart, group_value, count(*) AS review_count, count(DISTINCT id) AS podcast_count,
       avg(rating) AS average_rating
FROM members
GROUP BY mart, group_value
