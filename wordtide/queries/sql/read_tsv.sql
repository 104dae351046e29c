SELECT line_no, source_file,
    max(field_value) FILTER (field_name = 'speaker') AS speaker,
    max(field_value) FILTER (field_name = 'hometown') AS hometown,
    max(field_value) FILTER (field_name = 'birth_year') AS birth_year
FROM tsv_cells JOIN supplement_lines USING (line_no, supplement)
WHERE supplement = 'speakers' GROUP BY ALL
