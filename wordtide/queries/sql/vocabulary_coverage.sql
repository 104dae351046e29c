WITH windows AS (
    SELECT list(coalesce(word_id, 1000001)) OVER (
        PARTITION BY filename ORDER BY pos ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING
    ) AS ids
    FROM doc_tokens LEFT JOIN ranked_words ON token = word
),
rarest AS (
    SELECT n, list_max(ids[:n]) AS rarest_id, count(*) AS uses
    FROM (SELECT ids, generate_subscripts(ids, 1) AS n FROM windows) GROUP BY ALL
),
settings AS (
    SELECT n, unnest([100, 1000, 10000, 100000, 1000000])::BIGINT AS cap
    FROM (SELECT unnest([1, 2, 3, 4, 5, 6]) AS n)
)
SELECT cap, settings.n, coalesce(sum(uses), 0)::BIGINT AS runs,
    coalesce(sum(uses) FILTER (rarest_id <= cap), 0)::BIGINT AS kept_runs,
    kept_runs / nullif(sum(uses), 0) AS coverage
FROM settings LEFT JOIN rarest USING (n) GROUP BY cap, settings.n
