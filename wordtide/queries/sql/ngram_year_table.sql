WITH yearly AS (
    SELECT n, gram, air_date_year, sum(uses)::BIGINT AS uses, count(*) AS texts
    FROM grams JOIN records USING (filename) GROUP BY ALL
)
SELECT yearly.*, 1e6 * uses / nwords AS per_million
FROM yearly JOIN year_sizes ON yearly.air_date_year IS NOT DISTINCT FROM year_sizes.air_date_year
QUALIFY sum(uses) OVER (PARTITION BY n, gram) >= 10
