SELECT genres.genre, air_date_year, count(*) AS texts, sum(nwords)::BIGINT AS nwords,
    sum(test_uses)::BIGINT AS hits, count(*) FILTER (test_uses > 0) AS hit_texts,
    1e6 * sum(test_uses) / nullif(sum(nwords), 0) AS per_million
FROM sized_records JOIN (SELECT DISTINCT filename, genre FROM genre_rows) AS genres USING (filename)
GROUP BY ALL
