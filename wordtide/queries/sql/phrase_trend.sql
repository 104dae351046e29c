WITH wanted AS (
    SELECT air_date_year, nwords,
        unnest(['the test', 'a fair test', 'put to the test', 'I don''t know',
            'at the end of the day']) AS phrase
    FROM year_sizes
),
found AS (SELECT gram, air_date_year AS found_in, uses FROM grams JOIN records USING (filename))
SELECT phrase, air_date_year, nwords, coalesce(sum(uses), 0)::BIGINT AS hits,
    1e6 * hits / nullif(nwords, 0) AS per_million
FROM wanted LEFT JOIN found
    ON gram = replace(phrase, '''', ' '' ') AND found_in IS NOT DISTINCT FROM air_date_year
GROUP BY phrase, air_date_year, nwords
