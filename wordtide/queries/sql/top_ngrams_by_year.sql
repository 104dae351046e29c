SELECT air_date_year, n,
    (row_number() OVER (PARTITION BY air_date_year, n ORDER BY sum(uses) DESC, gram))::INT AS place,
    gram, sum(uses)::BIGINT AS uses, count(*) AS texts
FROM grams JOIN records USING (filename) GROUP BY air_date_year, n, gram QUALIFY place <= 20
