WITH buckets AS (
    FROM (SELECT COLUMNS('^air_date_') FROM records UNION ALL BY NAME SELECT 0 AS air_date_year)
    UNPIVOT INCLUDE NULLS (bucket FOR field_name IN (COLUMNS(*)))
)
SELECT field_name, min(bucket) FILTER (bucket > 0) AS min_value,
    max(bucket) FILTER (bucket > 0) AS max_value, count(*) FILTER (bucket > 0) AS texts
FROM buckets GROUP BY field_name
