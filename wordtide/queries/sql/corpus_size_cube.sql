SELECT grouping(series) = 0 AS by_series, grouping(air_date_year) = 0 AS by_year, by_genre,
    series, air_date_year, entries.genre,
    count(*) AS texts, sum(nwords)::BIGINT AS nwords, count(DISTINCT speaker) AS speakers
FROM sized_records JOIN (
    SELECT filename, true AS by_genre, genre_rows.genre
    FROM records LEFT JOIN genre_rows USING (filename)
    UNION SELECT filename, false, NULL FROM records
) AS entries USING (filename)
GROUP BY by_genre, entries.genre, CUBE (series, air_date_year)
