WITH last_rows AS (
    SELECT filename, series,
        CASE WHEN regexp_full_match(air_date, ' *[0-9]{1,18} *(- *[0-9]{1,18} *)*')
            THEN trim(split_part(air_date, '-', 1))::BIGINT END AS air_date_year
    FROM catalog_records WHERE filename IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY line_no DESC) = 1
),
sums AS (
    SELECT series, air_date_year, word, sum(uses)::BIGINT AS uses, count(*) AS texts
    FROM doc_words JOIN last_rows USING (filename) GROUP BY ALL
)
SELECT *, (sum(uses) OVER (PARTITION BY series, air_date_year))::BIGINT AS nwords,
    1e6 * uses / nwords AS per_million
FROM sums
