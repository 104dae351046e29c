WITH monthly AS (
    SELECT word, air_date_month_year, sum(uses) AS found FROM doc_words JOIN records USING (filename)
    WHERE air_date_month_year BETWEEN 1 AND 12 GROUP BY ALL
),
months AS (SELECT air_date_month_year, sum(found) AS nwords FROM monthly GROUP BY ALL),
common AS (
    SELECT word, 1e6 * sum(found) / (SELECT sum(nwords) FROM months) AS usual,
        unnest(range(1, 13)) AS air_date_month_year
    FROM monthly GROUP BY word HAVING sum(found) >= 24
)
SELECT word, air_date_month_year, coalesce(found, 0)::BIGINT AS uses,
    1e6 * uses / nwords AS per_million, per_million / usual AS lift
FROM common JOIN months USING (air_date_month_year)
LEFT JOIN monthly USING (word, air_date_month_year)
