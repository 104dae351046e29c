SELECT line_no, doc_id, tag, dense_rank() OVER (ORDER BY tag__count DESC, tag) AS tag__id, tag__count
FROM (SELECT *, count(*) OVER (PARTITION BY tag) AS tag__count FROM tag_rows)
