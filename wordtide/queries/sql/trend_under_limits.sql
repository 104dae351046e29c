WITH found AS (
    SELECT filename, sum(uses) AS uses FROM doc_words WHERE word IN ('test', 'tests') GROUP BY ALL
),
tagged AS (
    SELECT filename FROM tag_rows JOIN id_registry USING (doc_id)
    WHERE tag IN ('rerun', 'live', 'award')
)
SELECT air_date_year, count(*) AS texts, sum(nwords)::BIGINT AS nwords,
    coalesce(sum(uses), 0)::BIGINT AS hits, 1e6 * hits / nullif(sum(nwords), 0) AS per_million
FROM sized_records SEMI JOIN tagged USING (filename) LEFT JOIN found USING (filename)
WHERE air_date_year BETWEEN 2000 AND 2020 AND list_has_any(genre, ['interview', 'news', 'science'])
GROUP BY air_date_year
