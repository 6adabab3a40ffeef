-- Where the source reviews end up.
WITH sizes AS (
    SELECT (SELECT count(*) FROM reviews) AS source_rows,
           (SELECT count(*) FROM reviews WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(rating))
               AS complete_rows,
           (SELECT count(*) FROM extract_reviews) AS staged_rows,
           (SELECT count(*) FROM orphan_reviews) AS orphan_rows,
           (SELECT count(*) FROM build_review_fact) AS fact_rows
)
SELECT source_rows, source_rows - complete_rows AS dropped_missing,
       complete_rows - staged_rows AS dropped_bad_time, staged_rows, orphan_rows,
       fact_rows - (staged_rows - orphan_rows) AS multiplied_rows, fact_rows
FROM sizes
