-- The bad lines of the staged files.
SELECT file_name, line_no, line_text, len(f)::INTEGER AS field_count, reason
FROM judged_lines
WHERE reason IS NOT NULL
