-- Every value of the three source tables as text, with NaN as null. Each column also has one row
-- that is not counted, so that an empty table keeps its columns.
WITH tables (table_name, names, cells, counted) AS (
    SELECT 'reviews', ['podcast_id', 'title', 'content', 'rating', 'author_id', 'created_at'],
           [podcast_id, title, content, if(isnan(rating), NULL, rating::VARCHAR), author_id,
            created_at],
           counted
    FROM (SELECT *, true AS counted FROM reviews UNION ALL BY NAME SELECT false AS counted)
    UNION ALL
    SELECT 'podcasts', ['podcast_id', 'itunes_id', 'slug', 'itunes_url', 'title'],
           [podcast_id, itunes_id, slug, itunes_url, title], counted
    FROM (SELECT *, true AS counted FROM podcasts UNION ALL BY NAME SELECT false AS counted)
    UNION ALL
    SELECT 'categories', ['podcast_id', 'category'], [podcast_id, category], counted
    FROM (SELECT *, true AS counted FROM categories UNION ALL BY NAME SELECT false AS counted)
)
SELECT table_name, unnest(names) AS column_name, unnest(cells) AS value, counted FROM tables
