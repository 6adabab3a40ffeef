-- Each staged file with its target and whether it loads.
SELECT file_name, target, count(*) AS line_count,
       CASE WHEN target IS NOT NULL THEN count(reason) END AS bad_lines,
       CASE WHEN target IS NULL THEN 'ignored' WHEN count(reason) > 0 THEN 'refused'
            ELSE 'loaded' END AS status
FROM judged_lines
GROUP BY file_name, target
