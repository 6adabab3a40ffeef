-- The logged calls that brought a document, with some of its fields.
SELECT itunes_id, response_id, fetched_at,
       document ->> 'artistName' AS artist_name,
       document ->> 'primaryGenreName' AS primary_genre,
       document ->> 'contentAdvisoryRating' AS advisory_rating,
       document ->> 'trackCount' AS track_count_text
FROM judged_calls
WHERE outcome = 'found'
