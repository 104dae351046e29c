WITH yearly AS (
    SELECT n, air_date_year, sum(uses) AS uses,
        air_date_year = min(air_date_year) OVER (PARTITION BY gram) AS is_first,
        air_date_year = max(air_date_year) OVER (PARTITION BY gram) AS is_last
    FROM grams JOIN records USING (filename)
    WHERE air_date_year BETWEEN 1900 AND 2100 GROUP BY n, gram, air_date_year
)
SELECT n, air_date_year, sum(uses)::BIGINT AS uses, count(*) AS distinct_grams,
    count(*) FILTER (is_first) AS new_grams, count(*) FILTER (is_last) AS last_seen_grams,
    (sum(new_grams) OVER (PARTITION BY n ORDER BY air_date_year))::BIGINT AS grams_so_far
FROM yearly GROUP BY n, air_date_year
