WITH asked AS (SELECT DISTINCT filename FROM phone_transcripts WHERE filename IS NOT NULL),
counts AS (
    SELECT filename, word_id, word, count(*) AS uses
    FROM doc_tokens SEMI JOIN first_rows USING (filename) JOIN word_list ON token = word
    GROUP BY ALL
)
SELECT filename, word_id,
    CASE WHEN doc_id IS NULL THEN 'unknown'
        WHEN first_rows.line_no IS NULL THEN 'no_record'
        WHEN latest_texts.line_no IS NULL THEN 'no_text'
        ELSE 'finished' END AS status,
    doc_id, searchstring, coalesce(sum(uses) OVER (PARTITION BY filename), 0)::BIGINT AS nwords,
    word, coalesce(uses, 0) AS uses
FROM asked LEFT JOIN doc_ids USING (filename) LEFT JOIN first_rows USING (filename)
LEFT JOIN latest_texts USING (filename) LEFT JOIN counts USING (filename)
