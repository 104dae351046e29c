WITH neighbours AS (
    SELECT word, side, neighbour, count(*) FILTER (air_date_year < 2010) AS early,
        count(*) FILTER (air_date_year >= 2010) AS late
    FROM (
        SELECT air_date_year, unnest([word1, word2]) AS word, unnest(['after', 'before']) AS side,
            unnest([word2, word1]) AS neighbour
        FROM doc_pairs JOIN records USING (filename) WHERE air_date_year BETWEEN 1900 AND 2100
    )
    GROUP BY ALL
),
common AS (
    SELECT word, (sum(uses) FILTER (air_date_year < 2010))::BIGINT AS early_uses,
        (sum(uses) FILTER (air_date_year >= 2010))::BIGINT AS late_uses
    FROM plausible_uses GROUP BY word HAVING early_uses >= 20 AND late_uses >= 20
)
SELECT word, early_uses, late_uses,
    sum(early * late) / nullif(sqrt(sum(early * early) * sum(late * late)), 0) AS similarity
FROM common LEFT JOIN neighbours USING (word) GROUP BY ALL
