WITH cells AS (
    SELECT word, sum(uses) AS uses, count(*) AS texts,
        sum(uses) / sum(sum(uses)) OVER (PARTITION BY word) AS word_share,
        sum(sum(uses)) OVER (PARTITION BY speaker) / sum(sum(uses)) OVER () AS corpus_share
    FROM doc_words JOIN records USING (filename) GROUP BY word, speaker
)
SELECT word, sum(uses)::BIGINT AS uses, sum(texts)::BIGINT AS texts, count(*) AS speakers,
    (sum(abs(word_share - corpus_share)) + 1 - sum(corpus_share)) / 2 AS dispersion
FROM cells GROUP BY word
