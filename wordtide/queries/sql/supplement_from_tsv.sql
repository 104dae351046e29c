WITH kept AS (
    SELECT doc_id, cell['shelf'] AS shelf, cell['plays'] AS plays
    FROM tsv_records JOIN id_registry ON cell['filename'] = filename WHERE supplement = 'shelving'
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY line_no) = 1
),
numbered AS (
    SELECT *, dense_rank() OVER (ORDER BY shelved DESC, shelf NULLS LAST) AS shelf__id
    FROM (SELECT *, count(*) OVER (PARTITION BY shelf) AS shelved FROM kept)
)
SELECT doc_id, filename, shelf, shelf__id, plays FROM id_registry LEFT JOIN numbered USING (doc_id)
