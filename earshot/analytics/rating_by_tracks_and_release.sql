-- Ratings per band of episode counts and release year.
WITH per_podcast AS (
    SELECT itunes_id,
           CASE WHEN track_count >= 200 THEN '200+' WHEN track_count >= 50 THEN '50-199'
                WHEN track_count >= 10 THEN '10-49' WHEN track_count < 10 THEN 'under 10' END
               AS track_band,
           year(release_date)::INTEGER AS release_year, count(*) AS n, sum(rating) AS total
    FROM described_fact
    GROUP BY ALL
)
SELECT track_band, release_year, sum(n)::BIGINT AS review_count, count(*) AS podcast_count,
       sum(total) / sum(n) AS average_rating, avg(total / n) AS average_podcast_rating
FROM per_podcast
GROUP BY track_band, release_year
