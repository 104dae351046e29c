WITH searches AS (
    SELECT saved_searches.*, array_to_string(tokens, ' ') AS wanted
    FROM saved_searches JOIN word_splits ON origin = 'search' AND id = search_id
    WHERE len(tokens) BETWEEN 1 AND 6
),
found AS (
    SELECT search_id, filename, sum(uses) AS found_uses
    FROM searches JOIN grams ON lower(gram) = lower(wanted)
    WHERE gram = wanted OR words_collation = 'Case_Insensitive' GROUP BY ALL
),
admitted AS (
    SELECT search_id, filename, nwords FROM searches JOIN sized_records AS record
    ON (searches.series IS NULL OR searches.series = record.series)
        AND (searches.genre IS NULL OR list_contains(record.genre, searches.genre))
)
SELECT search_id, field_name, value_id, dictionaries.field_value, count(*) AS texts,
    count(found_uses) AS hit_texts, sum(nwords)::BIGINT AS nwords, sum(found_uses)::BIGINT AS hits,
    1e6 * hits / sum(nwords) AS per_million
FROM admitted JOIN (SELECT DISTINCT * FROM category_values) AS held USING (filename)
LEFT JOIN found USING (search_id, filename)
JOIN dictionaries USING (field_name)
WHERE held.field_value IS NOT DISTINCT FROM dictionaries.field_value
GROUP BY search_id, field_name, value_id, dictionaries.field_value HAVING hits > 0
