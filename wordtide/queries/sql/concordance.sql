SELECT filename, pos, token,
    coalesce(string_agg(token, ' ') OVER (text_order ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), '')
        AS left_context,
    coalesce(string_agg(token, ' ') OVER (text_order ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING), '')
        AS right_context,
    speaker, air_date_year
FROM doc_tokens JOIN records USING (filename)
WINDOW text_order AS (PARTITION BY filename ORDER BY pos)
QUALIFY lower(token) = 'test'
