-- The fact per store id and day.
SELECT itunes_id, created_at::DATE AS review_date, count(*) AS day_count, sum(rating) AS total,
       count(DISTINCT author_id) AS reviewer_count
FROM build_review_fact
GROUP BY ALL
