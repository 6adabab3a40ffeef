-- The complete rows of the next catalog, with clean text.
SELECT regexp_replace(
           replace(regexp_replace(COLUMNS(*), '[^\x00-\x7F]|[\\\r]', '', 'g'), ';', ','),
           '[\t\n]', '. ', 'g')
FROM podcasts_next
WHERE COLUMNS(*) IS NOT NULL
