WITH cells AS (
    SELECT series, word, sum(uses) AS a, sum(sum(uses)) OVER (PARTITION BY word) - a AS b,
        sum(sum(uses)) OVER (PARTITION BY series) AS c, sum(sum(uses)) OVER () - c AS d,
        (a + b) / (c + d) AS rate
    FROM doc_words JOIN records USING (filename) GROUP BY series, word
)
SELECT series, word, a::BIGINT AS uses, b::BIGINT AS other_uses,
    2 * (a * ln(a / (c * rate)) + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (d * rate)) END)
        AS log_likelihood
FROM cells WHERE series IS NOT NULL AND a * d > b * c AND log_likelihood >= 10.83
