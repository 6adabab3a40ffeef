-- Per month: how much of the fact has a dimension row.
WITH marked AS (
    SELECT *, itunes_id IN (SELECT itunes_id FROM build_podcast_dimension) AS enriched
    FROM build_review_fact
)
SELECT date_trunc('month', created_at)::DATE AS review_month, count(*) AS review_count,
       count(*) FILTER (enriched) AS enriched_reviews,
       enriched_reviews / review_count AS coverage,
       count(DISTINCT itunes_id) AS podcast_count,
       count(DISTINCT itunes_id) FILTER (enriched) AS enriched_podcasts,
       avg(rating) FILTER (enriched) AS enriched_rating,
       avg(rating) FILTER (NOT enriched) AS unenriched_rating
FROM marked
GROUP BY review_month
