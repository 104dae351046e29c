WITH monthly AS (
    SELECT word, air_date_month, month_no, sum(nwords)::BIGINT AS nwords,
        coalesce(sum(uses), 0)::BIGINT AS hits, 1e6 * hits / nullif(sum(nwords), 0) AS per_million
    FROM (SELECT *, unnest(['test', 'snow']) AS word FROM sized_records)
    LEFT JOIN doc_words USING (filename, word)
    WHERE air_date_month IS NOT NULL GROUP BY word, air_date_month, month_no
)
SELECT word, air_date_month, nwords, hits, per_million, avg(per_million) OVER (
    PARTITION BY word ORDER BY month_no RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING
) AS smoothed
FROM monthly
