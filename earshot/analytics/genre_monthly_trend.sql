-- Each genre's volume, share and rating from month to month.
WITH months AS (
    SELECT primary_genre, date_trunc('month', created_at)::DATE AS review_month,
           count(*) AS review_count, avg(rating) AS average_rating
    FROM described_fact
    GROUP BY ALL
)
SELECT m.*,
       m.review_count / sum(m.review_count) OVER (PARTITION BY m.review_month) AS month_share,
       coalesce(p.review_count, 0) AS previous_count, p.average_rating AS previous_rating,
       sum(m.review_count) OVER (PARTITION BY m.primary_genre ORDER BY m.review_month)::BIGINT
           AS running_count
FROM months m
LEFT JOIN months p
    ON p.primary_genre IS NOT DISTINCT FROM m.primary_genre
   AND p.review_month + INTERVAL 1 MONTH = m.review_month
