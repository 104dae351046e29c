WITH cells AS (
    SELECT speaker, sum(uses) AS found, found / sum(found) OVER (PARTITION BY speaker) AS p
    FROM doc_words JOIN records USING (filename) GROUP BY speaker, word
)
SELECT speaker, sum(found)::BIGINT AS nwords, count(*) AS distinct_words,
    count(*) FILTER (found = 1) AS words_used_once,
    1e4 * sum(found * (found - 1)) / (sum(found) * sum(found)) AS yule_k, -sum(p * log2(p)) AS entropy
FROM cells GROUP BY speaker
