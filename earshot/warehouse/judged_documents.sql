-- Each document that names a store id, with the dimension's columns and the rules it breaks. There
-- are three inputs: the document 'folder', the documents 'fetched' for the catalog, and those for
-- the 'next' catalog.
WITH offered AS (
    SELECT 'folder' AS input, file_name, metadata AS doc FROM load_staged_documents
    UNION ALL
    SELECT 'fetched', itunes_id, document FROM fetch_podcast_metadata
    UNION ALL
    SELECT 'next', itunes_id, document
    FROM latest_calls
    WHERE itunes_id <> '' AND itunes_id IN (SELECT itunes_id FROM podcasts_next)
), listed AS (
    SELECT input, itunes_id, count(*) AS listings, min(podcast_id) AS podcast_id,
           min(slug) AS slug, min(title) AS title
    FROM (
        SELECT unnest(['folder', 'fetched']) AS input, * FROM extract_podcasts
        UNION ALL
        SELECT 'next', * FROM clean_next_catalog
    )
    GROUP BY input, itunes_id
), texts AS (
    SELECT *, doc ->> 'collectionId' AS itunes_id, doc ->> 'collectionPrice' AS price_text,
           doc ->> 'trackCount' AS tracks_text, doc ->> 'releaseDate' AS release_text
    FROM offered
), typed AS (
    SELECT *,
           doc ->> 'artistName' AS artist_name,
           CASE WHEN regexp_full_match(price_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(price_text AS DOUBLE) END AS price,
           CASE WHEN json_type(doc, '$.genres') = 'ARRAY' THEN doc ->> '$.genres[*]' END AS genres,
           doc ->> 'primaryGenreName' AS primary_genre,
           doc ->> 'collectionExplicitness' AS explicitness,
           doc ->> 'contentAdvisoryRating' AS advisory_rating,
           CASE WHEN regexp_full_match(tracks_text, '[+-]?\d+')
                THEN try_cast(tracks_text AS INTEGER) END AS track_count,
           doc ->> 'country' AS country,
           try_cast(regexp_extract(
               CASE WHEN release_text NOT LIKE '0000%' THEN release_text END,
               '^(\d{4}-\d\d-\d\d($|[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?))'
                   || '(Z|[+-]\d\d:\d\d)?$',
               1) AS TIMESTAMP) AS release_date,
           count(*) OVER (PARTITION BY input, itunes_id) AS copies
    FROM texts
    WHERE itunes_id IS NOT NULL
)
SELECT input, file_name, itunes_id, podcast_id, slug, title, artist_name, price, genres,
       primary_genre, explicitness, advisory_rating, track_count, country, release_date,
       list_distinct([
           if(listings IS NULL, 'no_podcast', NULL),
           if(listings > 1, 'several_podcasts', NULL),
           if(copies > 1, 'duplicate_document', NULL),
           if(artist_name IS NULL, 'no_artist', NULL),
           if(price_text IS NOT NULL AND price IS NULL, 'bad_price', NULL),
           if(tracks_text IS NOT NULL AND track_count IS NULL, 'bad_track_count', NULL),
           if(release_text IS NOT NULL AND release_date IS NULL, 'bad_release_date', NULL)
       ]) AS reasons
FROM typed LEFT JOIN listed USING (input, itunes_id)
