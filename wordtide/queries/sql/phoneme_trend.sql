WITH found AS (
    SELECT filename, lead(token) OVER text_order AS vowel FROM phone_tokens
    WINDOW text_order AS (PARTITION BY filename ORDER BY pos)
    QUALIFY token = 'T' AND lead(token, 2) OVER text_order = 'S'
        AND lead(token, 3) OVER text_order = 'T' AND vowel IN ('EH', 'EH0', 'EH1', 'EH2')
),
per_text AS (
    SELECT air_date_year, len(tokens) AS size, unnest(['exact', 'any_stress']) AS matching,
        unnest([stressed, any_stress]) AS uses
    FROM phone_docs JOIN records USING (filename) LEFT JOIN (
        SELECT filename, count(*) FILTER (vowel = 'EH1') AS stressed, count(*) AS any_stress
        FROM found GROUP BY filename
    ) USING (filename)
)
SELECT matching, air_date_year, sum(size)::BIGINT AS tokens, coalesce(sum(uses), 0)::BIGINT AS hits,
    1e6 * hits / nullif(tokens, 0) AS per_million
FROM per_text GROUP BY matching, air_date_year
