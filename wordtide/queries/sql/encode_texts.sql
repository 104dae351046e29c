SELECT doc_id, n, w1, w2, w3, w4, w5, w6, uses
FROM latest_texts ANTI JOIN completed_keys USING (filename)
JOIN id_registry USING (filename) JOIN coded_counts USING (line_no)
