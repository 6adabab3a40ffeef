-- The mean rating for each advisory rating.
SELECT advisory_rating, avg(rating) AS average_rating FROM described_fact GROUP BY advisory_rating
