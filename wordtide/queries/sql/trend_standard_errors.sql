WITH years AS (
    SELECT air_date_year, count(*) AS m, sum(nwords) AS size, sum(nwords * nwords) AS squares,
        unnest((
            SELECT list(word) FROM (SELECT word FROM doc_words GROUP BY word HAVING sum(uses) >= 100)
        )) AS word
    FROM sized_records WHERE air_date_year IS NOT NULL AND nwords > 0
    GROUP BY air_date_year HAVING m >= 2
),
users AS (
    SELECT word, air_date_year, uses, nwords, sum(uses) OVER (PARTITION BY word, air_date_year) AS h
    FROM doc_words JOIN sized_records USING (filename)
)
SELECT word, air_date_year, coalesce(h, 0)::BIGINT AS hits, 1e6 * hits / size AS per_million,
    coalesce(1e6 / size * sqrt(m / (m - 1) * (
        sum((uses - h / size * nwords) ** 2) + (h / size) ** 2 * (squares - sum(nwords * nwords))
    )), 0) AS std_error
FROM years LEFT JOIN users USING (word, air_date_year)
GROUP BY word, air_date_year, m, size, squares, h
