SELECT doc_id, filename, (sum(uses) FILTER (n = 1))::BIGINT AS nwords,
    count(*) FILTER (n = 1) AS distinct_words, count(n) AS ngram_rows
FROM doc_ids SEMI JOIN first_rows USING (filename)
LEFT JOIN latest_texts USING (filename) LEFT JOIN coded_counts USING (line_no)
GROUP BY doc_id, filename
