-- Each genre's ten most lopsided terms of praise and of complaint.
WITH terms AS (
    SELECT primary_genre, rating,
           unnest(list_distinct(regexp_extract_all(lower(content), '[a-z]{3,}'))) AS term
    FROM described_fact
    WHERE primary_genre IS NOT NULL
), counts AS (
    SELECT primary_genre, term, count(*) FILTER (rating >= 4) AS good,
           count(*) FILTER (rating <= 2) AS bad
    FROM terms
    GROUP BY primary_genre, term
), sides (primary_genre, side, term, review_count, opposite_count) AS (
    SELECT primary_genre, 'praise', term, good, bad FROM counts
    UNION ALL
    SELECT primary_genre, 'complaint', term, bad, good FROM counts
)
SELECT primary_genre, side,
       row_number() OVER (
           PARTITION BY primary_genre, side
           ORDER BY (review_count + 1) / (opposite_count + 1) DESC, term)::INTEGER AS place,
       term, review_count, opposite_count
FROM sides
WHERE review_count >= 10
QUALIFY place <= 10
