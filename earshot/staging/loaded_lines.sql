-- The lines of the files that have a target and no bad line.
SELECT *
FROM judged_lines
WHERE target IS NOT NULL
QUALIFY count(reason) OVER (PARTITION BY file_name) = 0
