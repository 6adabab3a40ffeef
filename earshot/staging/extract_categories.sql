-- The complete category assignments, with clean text.
SELECT regexp_replace(
           replace(regexp_replace(COLUMNS(*), '[^\x00-\x7F]|[\\\r]', '', 'g'), ';', ','),
           '[\t\n]', '. ', 'g')
FROM categories
WHERE COLUMNS(*) IS NOT NULL
