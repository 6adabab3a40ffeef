-- The dimension rows that the next catalog and its lookups bring.
SELECT * EXCLUDE (input, file_name, reasons)
FROM judged_documents
WHERE input = 'next' AND len(reasons) = 0
