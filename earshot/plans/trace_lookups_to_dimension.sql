-- Each asked store id with the fate of its document.
SELECT asked.itunes_id AS asked_id, response_id, document ->> 'collectionId' AS collection_id,
       CASE WHEN outcome IS DISTINCT FROM 'found' THEN coalesce(outcome, 'error')
            WHEN reasons IS NULL THEN 'ignored'
            WHEN len(reasons) > 0 THEN 'rejected'
            ELSE 'loaded' END AS fate,
       list_sort(coalesce(reasons, [])) AS reasons
FROM extract_lookup_ids asked
LEFT JOIN latest_calls USING (itunes_id)
LEFT JOIN judged_documents judged ON input = 'fetched' AND file_name = asked.itunes_id
