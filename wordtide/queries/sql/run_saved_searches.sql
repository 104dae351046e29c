WITH searches AS (
    SELECT saved_searches.*, array_to_string(tokens, ' ') AS wanted
    FROM saved_searches JOIN word_splits ON origin = 'search' AND id = search_id
    WHERE len(tokens) BETWEEN 1 AND 6
),
buckets AS (
    FROM sized_records UNPIVOT (bucket FOR time_measure IN (COLUMNS('^air_date_')))
),
found AS (
    SELECT search_id, filename, sum(uses) AS uses
    FROM searches JOIN grams ON lower(gram) = lower(wanted)
    WHERE gram = wanted OR words_collation = 'Case_Insensitive' GROUP BY ALL
),
rates AS (
    SELECT search_id, bucket, greatest(smoothing_span, 0) AS span,
        CASE time_measure WHEN 'air_date_month' THEN month_no
            WHEN 'air_date_week' THEN bucket // 7 ELSE bucket END AS step,
        sum(nwords)::BIGINT AS nwords, coalesce(sum(uses), 0)::BIGINT AS hits
    FROM searches JOIN buckets USING (time_measure) LEFT JOIN found USING (search_id, filename)
    WHERE (searches.series IS NULL OR searches.series = buckets.series)
        AND (searches.genre IS NULL OR list_contains(buckets.genre, searches.genre))
    GROUP BY ALL
)
SELECT search_id, bucket, nwords, hits, 1e6 * hits / nullif(nwords, 0) AS per_million,
    avg(per_million) OVER (
        PARTITION BY search_id ORDER BY step RANGE BETWEEN span PRECEDING AND span FOLLOWING
    ) AS smoothed
FROM rates
