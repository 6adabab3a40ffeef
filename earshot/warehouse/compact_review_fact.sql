-- The months of the appended fact, each in as few files of a million rows as it needs.
SELECT date_trunc('month', created_at)::DATE AS review_month, count(*) AS review_count,
       count(added_in) AS appended_count, count(DISTINCT itunes_id) AS podcast_count,
       avg(rating) AS average_rating, ceil(count(*) / 1000000)::BIGINT AS file_count
FROM fact_incremental_append
GROUP BY review_month
