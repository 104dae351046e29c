SELECT field_name, count(DISTINCT field_value) AS distinct_values,
    greatest(max(length(field_value)), 1) AS max_length,
    (SELECT count(*) FROM first_rows) - count(DISTINCT filename) FILTER (field_value IS NOT NULL)
        AS missing_records
FROM (SELECT unnest(['series', 'speaker', 'genre']) AS field_name)
LEFT JOIN category_values USING (field_name)
GROUP BY field_name
