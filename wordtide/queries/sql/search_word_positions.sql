WITH phrases AS (
    SELECT phrase, tokens FROM saved_searches JOIN word_splits ON origin = 'search' AND id = search_id
    UNION SELECT 'at the end of the day, the', ['at', 'the', 'end', 'of', 'the', 'day', ',', 'the']
    UNION SELECT '. At the end of the day', ['.', 'At', 'the', 'end', 'of', 'the', 'day']
),
terms AS (
    SELECT phrase, len(tokens)::INT AS n, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS word
    FROM phrases
)
SELECT phrase, filename, (kept_tokens.pos - place + 1)::INT AS pos, n, air_date_year
FROM terms JOIN kept_tokens USING (word) JOIN records USING (filename)
GROUP BY 1, 2, 3, 4, 5 HAVING count(*) = n
