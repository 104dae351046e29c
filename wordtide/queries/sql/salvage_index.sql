WITH counts AS (
    SELECT DISTINCT batch_id, doc_id, n, [w1, w2, w3, w4, w5, w6][1:n] AS ids, uses FROM stored_counts
    WHERE ngram_rows IS NULL AND n BETWEEN 1 AND 6 AND uses > 0 AND doc_id IS NOT NULL
        AND list_count([w1, w2, w3, w4, w5, w6]) = n AND list_count(ids) = n
),
found AS (SELECT batch_id, n, count(*) AS ngram_rows, sum(uses) AS uses FROM counts GROUP BY ALL),
recorded AS (
    SELECT batch_id, n, sum(ngram_rows) AS ngram_rows, sum(uses) AS uses
    FROM stored_counts WHERE ngram_rows IS NOT NULL GROUP BY batch_id, n
),
broken AS (
    SELECT batch_id FROM found FULL JOIN recorded USING (batch_id, n)
    WHERE coalesce(found.ngram_rows, 0) <> coalesce(recorded.ngram_rows, 0)
        OR coalesce(found.uses, 0) <> coalesce(recorded.uses, 0)
),
unlisted AS (
    SELECT DISTINCT batch_id, doc_id, true AS has_unlisted
    FROM (SELECT batch_id, doc_id, unnest(ids) AS word_id FROM counts)
    ANTI JOIN (SELECT word_id FROM stored_words GROUP BY ALL HAVING count(DISTINCT word) = 1)
        USING (word_id)
),
holders AS (
    SELECT batch_id, doc_id, count(*) AS all_rows, sum(uses) AS all_uses,
        coalesce(sum(uses) FILTER (n = 1), 0) AS counted, count(DISTINCT ids) < count(*) AS repeats
    FROM counts ANTI JOIN broken USING (batch_id) GROUP BY batch_id, doc_id
    QUALIFY batch_id = min(batch_id) OVER (PARTITION BY doc_id)
),
entries AS (FROM stored_documents QUALIFY line_no = min(line_no) OVER (PARTITION BY doc_id)),
judged AS (
    SELECT *, CASE WHEN line_no > min(line_no) OVER (PARTITION BY filename) THEN 'duplicate'
        WHEN batch_id IS NULL THEN if(coalesce(nwords, 0) = 0, 'empty', 'lost')
        WHEN repeats OR has_unlisted OR counted <> coalesce(nwords, 0) THEN 'damaged'
        ELSE 'kept' END AS status
    FROM entries LEFT JOIN holders USING (doc_id) LEFT JOIN unlisted USING (batch_id, doc_id)
)
SELECT doc_id, filename, status, if(status = 'kept', batch_id, NULL) AS batch_id,
    if(status = 'kept', all_rows, 0) AS ngram_rows, if(status = 'kept', all_uses, 0)::BIGINT AS uses
FROM judged
