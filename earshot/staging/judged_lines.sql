-- Each staged line with its file's target, its fields and the reason why it is bad, if it is.
WITH split AS (
    SELECT *,
           nullif(regexp_extract(file_name, '(reviews|podcasts|categories)\.csv$', 1), '')
               AS target,
           [nullif(field, '\N') FOR field IN string_split(line_text, ';')] AS f
    FROM staged_lines
), timed AS (
    SELECT *,
           try_cast(regexp_extract(
               CASE WHEN f[6] NOT LIKE '0000%' THEN f[6] END,
               '^(\d{4}-\d\d-\d\d($|[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?))'
                   || '(Z|[+-]\d\d:\d\d)?$',
               1) AS TIMESTAMP) AS created_at
    FROM split
)
SELECT *,
       CASE
           WHEN target IS NULL THEN NULL
           WHEN len(f) <> CASE target WHEN 'reviews' THEN 6 WHEN 'podcasts' THEN 5 ELSE 2 END
               THEN 'field_count'
           WHEN f[1] IS NULL OR (target = 'podcasts' AND f[2] IS NULL) THEN 'null_key'
           WHEN target <> 'reviews' THEN NULL
           WHEN NOT regexp_full_match(f[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
               THEN 'bad_rating'
           WHEN f[6] IS NOT NULL AND created_at IS NULL THEN 'bad_time'
       END AS reason
FROM timed
