-- How many of each month's new authors review in later months.
WITH authors AS (
    SELECT author_id, date_trunc('month', min(created_at))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', min(created_at))) AS cohort_size
    FROM extract_reviews
    GROUP BY author_id
)
SELECT cohort_month, date_diff('month', cohort_month, created_at::DATE)::INTEGER AS months_since,
       count(DISTINCT author_id) AS active_reviewers, cohort_size,
       active_reviewers / cohort_size AS retention
FROM extract_reviews JOIN authors USING (author_id)
GROUP BY cohort_month, months_since, cohort_size
