WITH centred AS (
    SELECT *,
        air_date_year - sum(air_date_year * nwords) OVER by_word / sum(nwords) OVER by_word AS x,
        rate - all_uses / sum(nwords) OVER by_word AS y
    FROM yearly_rates WHERE all_uses >= 20 WINDOW by_word AS (PARTITION BY word)
)
SELECT word, all_uses AS uses, 1e6 * all_uses / sum(nwords) AS per_million,
    if(count(*) > 1, 1e6 * sum(nwords * x * y) / sum(nwords * x * x), NULL) AS slope
FROM centred GROUP BY word, all_uses
