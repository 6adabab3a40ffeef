-- Each author's current review of each podcast after the feed is merged in.
WITH versions AS (
    SELECT *, NULL::BIGINT AS delivery_id FROM extract_reviews
    UNION ALL BY NAME
    SELECT * EXCLUDE (received_at) FROM clean_deliveries
)
SELECT *,
       CASE WHEN delivery_id IS NULL THEN 'kept'
            WHEN bool_or(delivery_id IS NULL) OVER pair THEN 'updated'
            ELSE 'inserted' END AS action
FROM versions
WINDOW pair AS (PARTITION BY podcast_id, author_id)
QUALIFY row_number() OVER (
    pair ORDER BY created_at DESC, delivery_id DESC NULLS LAST, rating DESC, title DESC,
                  content DESC) = 1
