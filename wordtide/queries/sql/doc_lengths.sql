SELECT doc_id, nullif(count(word), 0) AS nwords
FROM latest_texts JOIN id_registry USING (filename)
LEFT JOIN line_tokens USING (line_no) LEFT JOIN word_list ON token = word
GROUP BY doc_id
