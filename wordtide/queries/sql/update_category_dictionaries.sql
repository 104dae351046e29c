WITH early AS (
    SELECT * FROM catalog_records WHERE filename IS NOT NULL AND load_no <= 1
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY line_no) = 1
),
early_values AS (
    SELECT 'series' AS field_name, series AS field_value FROM early
    UNION ALL SELECT 'speaker', speaker FROM early
    UNION ALL SELECT 'genre', unnest(list_filter(genre, lambda g: g IS NOT NULL)) FROM early
),
merged AS (
    SELECT field_name, field_value, max(old_id) AS old_id, coalesce(max(uses), 0) AS uses
    FROM (
        SELECT field_name, field_value, row_number() OVER (
            PARTITION BY field_name ORDER BY count(*) DESC, field_value NULLS LAST
        ) AS old_id
        FROM early_values GROUP BY field_name, field_value
        UNION ALL BY NAME SELECT field_name, field_value, uses FROM dictionaries
    )
    GROUP BY ALL
)
SELECT field_name,
    coalesce(old_id, coalesce(max(old_id) OVER (PARTITION BY field_name), 0) + row_number() OVER (
        PARTITION BY field_name, old_id IS NULL ORDER BY uses DESC, field_value NULLS LAST
    )) AS value_id,
    field_value, uses, old_id IS NULL AS is_new
FROM merged
