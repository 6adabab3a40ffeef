-- Each podcast's trailing 30 days against its whole history.
SELECT itunes_id, review_date, day_count,
       (sum(day_count) OVER recent)::BIGINT AS count_30d,
       sum(total) OVER recent / sum(day_count) OVER recent AS rating_30d,
       sum(total) OVER history / sum(day_count) OVER history AS lifetime_rating
FROM podcast_days
WINDOW history AS (PARTITION BY itunes_id ORDER BY review_date),
       recent AS (PARTITION BY itunes_id ORDER BY review_date RANGE INTERVAL 29 DAYS PRECEDING)
