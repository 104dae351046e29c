SELECT filename, token AS w1, lead(token, 1) OVER text_order AS w2,
    lead(token, 2) OVER text_order AS w3
FROM doc_tokens WINDOW text_order AS (PARTITION BY filename ORDER BY pos) QUALIFY w3 IS NOT NULL
