SELECT dialect_area, air_date_year, count(*) AS texts, sum(nwords)::BIGINT AS nwords,
    sum(test_uses)::BIGINT AS hits, 1e6 * sum(test_uses) / nullif(sum(nwords), 0) AS per_million
FROM sized_records JOIN supplemented USING (filename) GROUP BY ALL
