WITH scored AS (
    SELECT filename, word, uses, count(*) OVER (PARTITION BY word) AS texts,
        uses * ln((SELECT count(DISTINCT filename) FROM doc_words) / texts) AS score
    FROM doc_words
)
SELECT filename,
    (row_number() OVER (PARTITION BY filename ORDER BY round(score, 9) DESC, word))::INT AS place,
    word, uses, texts, score
FROM scored QUALIFY place <= 5
