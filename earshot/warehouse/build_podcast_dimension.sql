-- The dimension built from the document folder.
SELECT * EXCLUDE (input, file_name, reasons)
FROM judged_documents
WHERE input = 'folder' AND len(reasons) = 0
