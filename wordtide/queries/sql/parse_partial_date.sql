SELECT line_no, air_date, parts[1] AS year, parts[2] AS month, parts[3] AS day
FROM (
    SELECT *, CASE WHEN regexp_full_match(air_date, ' *[0-9]{1,18} *(- *[0-9]{1,18} *)*')
        THEN string_split(replace(air_date, ' ', ''), '-')::BIGINT[] END AS parts
    FROM catalog_records
)
