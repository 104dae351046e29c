WITH continued AS (
    SELECT n, regexp_replace(gram, ' [^ ]+$', '') AS context,
        regexp_extract(gram, '[^ ]+$') AS next_word, sum(uses)::BIGINT AS uses
    FROM grams WHERE n > 1 GROUP BY n, gram
)
SELECT n, context,
    (row_number() OVER (PARTITION BY context ORDER BY uses DESC, next_word))::INT AS place,
    next_word, uses, (sum(uses) OVER (PARTITION BY context))::BIGINT AS context_uses,
    uses / context_uses AS probability
FROM continued QUALIFY place <= 5 AND context_uses >= 20
