SELECT source, key, coalesce(translate(try(decode(raw)), chr(13) || chr(10), '  '), 'BADDATA') AS text
FROM (
    SELECT 'text_lines' AS source, line_no::VARCHAR AS key, line AS raw FROM text_lines
    UNION ALL SELECT 'text_files', file_path, file_bytes FROM text_files
)
