SELECT doc_id, n, w1, w2, w3, w4, w5, w6, uses
FROM coded_counts JOIN latest_texts USING (line_no) SEMI JOIN first_rows USING (filename)
JOIN doc_ids USING (filename)
