SELECT p.air_date_year AS year1, q.air_date_year AS year2,
    count(*) FILTER (p.rate > 0 AND q.rate > 0) AS shared_words,
    sum(
        CASE WHEN p.rate > 0 THEN p.rate * log2(2 * p.rate / (p.rate + q.rate)) ELSE 0 END
        + CASE WHEN q.rate > 0 THEN q.rate * log2(2 * q.rate / (p.rate + q.rate)) ELSE 0 END
    ) / 2 AS divergence
FROM yearly_rates AS p JOIN yearly_rates AS q ON p.word = q.word AND p.air_date_year < q.air_date_year
GROUP BY ALL
