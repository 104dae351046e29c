SELECT filename, line_no, doc_id FROM latest_texts LEFT JOIN id_registry USING (filename)
