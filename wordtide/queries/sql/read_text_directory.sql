SELECT left(file_path, -4) AS filename,
    coalesce(translate(try(decode(file_bytes)), chr(13) || chr(10), '  '), 'BADDATA') AS text
FROM text_files WHERE ends_with(file_path, '.txt')
