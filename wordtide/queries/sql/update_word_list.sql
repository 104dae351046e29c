WITH old AS (SELECT count(*) AS size, coalesce(max(word_id), 0) AS highest FROM word_list)
SELECT word_id, word,
    if((SELECT size FROM old) >= 1000000, word_list.uses, coalesce(word_totals.uses, 0)) AS uses,
    false AS is_new
FROM word_list LEFT JOIN word_totals USING (word)
UNION ALL
SELECT (SELECT highest FROM old) + row_number() OVER (ORDER BY word_id), word, uses, true
FROM ranked_words ANTI JOIN word_list USING (word)
QUALIFY row_number() OVER (ORDER BY word_id) <= 1000000 - (SELECT size FROM old)
