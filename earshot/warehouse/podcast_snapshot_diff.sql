-- The podcasts whose rows differ between the two catalogs.
WITH sides AS (
    SELECT 'old' AS side, * FROM podcasts UNION SELECT 'new', * FROM podcasts_next
), sets AS (
    SELECT side, podcast_id, count(*) AS size,
           list_sort(list([itunes_id, slug, itunes_url, title])) AS whole_rows,
           list_sort(list(DISTINCT [COLUMNS(['itunes_id', 'slug', 'itunes_url', 'title'])]))
    FROM sides
    WHERE podcast_id IS NOT NULL
    GROUP BY side, podcast_id
)
SELECT podcast_id,
       CASE WHEN o.size IS NULL THEN 'added' WHEN n.size IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       coalesce(o.size, 0) AS old_rows,
       coalesce(n.size, 0) AS new_rows,
       [name FOR name IN [
           if(o.itunes_id <> n.itunes_id, 'itunes_id', NULL),
           if(o.slug <> n.slug, 'slug', NULL),
           if(o.itunes_url <> n.itunes_url, 'itunes_url', NULL),
           if(o.title <> n.title, 'title', NULL)
       ] IF name IS NOT NULL] AS changed_columns
FROM (SELECT * FROM sets WHERE side = 'old') o
FULL JOIN (SELECT * FROM sets WHERE side = 'new') n USING (podcast_id)
WHERE o.whole_rows IS DISTINCT FROM n.whole_rows
