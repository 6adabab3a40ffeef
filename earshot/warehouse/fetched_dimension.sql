-- The dimension built from freshly fetched documents.
SELECT * EXCLUDE (input, file_name, reasons)
FROM judged_documents
WHERE input = 'fetched' AND len(reasons) = 0
