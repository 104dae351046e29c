WITH names AS (
    SELECT filename FROM transcripts UNION SELECT filename FROM catalog_records
    UNION SELECT filename FROM id_registry UNION SELECT filename FROM completed_keys
),
counted AS (
    SELECT filename,
        (SELECT count(text) FROM transcripts t WHERE t.filename = names.filename) AS text_rows,
        (SELECT count(DISTINCT text) FROM transcripts t WHERE t.filename = names.filename)
            AS text_versions,
        (SELECT count(*) FROM catalog_records c WHERE c.filename = names.filename) AS catalog_rows,
        doc_id, filename IN (SELECT filename FROM completed_keys) AS finished
    FROM names LEFT JOIN id_registry USING (filename) WHERE filename IS NOT NULL
)
SELECT *, CASE WHEN text_rows > 0 AND catalog_rows > 0 THEN 'matched'
    WHEN text_rows > 0 THEN 'uncatalogued' WHEN catalog_rows > 0 THEN 'no_text'
    ELSE 'stale' END AS status
FROM counted
