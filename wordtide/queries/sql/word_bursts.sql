WITH hot AS (
    SELECT word, air_date_month, month_no, sum(uses) AS month_uses
    FROM doc_words JOIN records USING (filename) WHERE air_date_month IS NOT NULL
    GROUP BY word, air_date_month, month_no
    QUALIFY month_uses >= 3 AND count(*) >= 2
        AND month_uses * sum(month_uses) OVER ()
            >= 10 * sum(month_uses) OVER (PARTITION BY word)
                * sum(month_uses) OVER (PARTITION BY month_no)
)
SELECT word, min(air_date_month) AS first_month, max(air_date_month) AS last_month,
    count(*)::INT AS months, sum(month_uses)::BIGINT AS uses,
    first(air_date_month ORDER BY month_uses DESC, month_no) AS peak_month
FROM (
    SELECT *, month_no - row_number() OVER (PARTITION BY word ORDER BY month_no) AS stretch FROM hot
)
GROUP BY word, stretch
