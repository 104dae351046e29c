SELECT word, all_uses AS uses,
    if(min(rate) < max(rate) AND min(wanted) < max(wanted), corr(rate, wanted), NULL) AS correlation
FROM yearly_rates
LEFT JOIN (SELECT air_date_year, rate AS wanted FROM yearly_rates WHERE word = 'test')
    USING (air_date_year)
WHERE word <> 'test' AND all_uses >= 20 GROUP BY word, all_uses
