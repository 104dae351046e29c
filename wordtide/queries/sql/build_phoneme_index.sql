WITH sounds AS (
    SELECT token, row_number() OVER (ORDER BY count(*) DESC, token DESC) AS word_id
    FROM phone_tokens GROUP BY token
),
windows AS (
    SELECT filename, list(token) OVER ahead AS spelled, list(word_id) OVER ahead AS ids
    FROM phone_tokens SEMI JOIN first_rows USING (filename) JOIN sounds USING (token)
    WINDOW ahead AS (PARTITION BY filename ORDER BY pos ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING)
)
SELECT n, array_to_string(spelled[:n], ' ') AS gram, array_to_string(ids[:n], ' ') AS word_ids,
    count(*) AS uses, count(DISTINCT filename) AS texts
FROM (SELECT *, generate_subscripts(ids, 1)::INT AS n FROM windows)
WHERE list_max(ids[:n]) <= 1000000
GROUP BY ALL
