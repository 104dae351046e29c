SELECT filename, latest_texts.line_no AS text_line_no, first_rows.line_no AS record_line_no
FROM latest_texts FULL JOIN first_rows USING (filename)
