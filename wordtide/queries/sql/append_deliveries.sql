WITH arrived AS (
    SELECT filename, min(load_no) AS catalogued_in, arg_min_null(series, (load_no, line_no)) AS series
    FROM catalog_records WHERE filename IS NOT NULL GROUP BY filename
),
offered AS (
    SELECT filename, line_no, load_no
    FROM transcripts JOIN arrived USING (filename) WHERE text IS NOT NULL
    QUALIFY load_no <= greatest(catalogued_in, min(load_no) OVER (PARTITION BY filename))
),
counted AS (SELECT filename, arg_max(line_no, (load_no, line_no)) AS line_no FROM offered GROUP BY ALL)
SELECT series, count(*) AS texts, coalesce(sum(len(tokens)), 0)::BIGINT AS nwords,
    coalesce(sum(len([token FOR token IN tokens IF token = 'test'])), 0)::BIGINT AS hits,
    1e6 * hits / nullif(nwords, 0) AS per_million
FROM arrived LEFT JOIN counted USING (filename) LEFT JOIN split_texts USING (line_no)
GROUP BY series
