-- Each rejected document with each rule it breaks.
SELECT file_name, unnest(reasons) AS reason, itunes_id FROM judged_documents WHERE input = 'folder'
