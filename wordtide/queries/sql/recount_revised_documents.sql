WITH early AS (
    SELECT filename, arg_max(tokens, line_no) AS early_tokens
    FROM transcripts JOIN split_texts USING (line_no)
    WHERE load_no <= 1 AND text IS NOT NULL GROUP BY filename
)
SELECT doc_id, filename, (sum(uses) FILTER (n = 1))::BIGINT AS nwords,
    CASE WHEN early_tokens = tokens THEN 1 WHEN early_tokens <> tokens THEN 2 ELSE 3 END AS run_no,
    count(n) AS ngram_rows
FROM latest_texts JOIN split_texts USING (line_no) JOIN id_registry USING (filename)
LEFT JOIN early USING (filename) LEFT JOIN coded_counts USING (line_no)
GROUP BY doc_id, filename, run_no
