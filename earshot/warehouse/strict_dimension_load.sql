-- Three all-or-nothing inserts: every document, then the accepted ones twice.
WITH counts AS (
    SELECT count(*) FILTER (len(reasons) = 0) AS good, count(*) FILTER (len(reasons) > 0) AS bad
    FROM judged_documents
    WHERE input = 'folder'
), loads (load_no, offered_count, offender_count, rows_after) AS (
    SELECT 1, good + bad, bad, if(bad = 0, good, 0) FROM counts
    UNION ALL
    SELECT 2, good, if(bad = 0, good, 0), good FROM counts
    UNION ALL
    SELECT 3, good, good, good FROM counts
)
SELECT load_no, offered_count, offender_count,
       if(offender_count > 0, 'aborted', 'committed') AS status, rows_after
FROM loads
