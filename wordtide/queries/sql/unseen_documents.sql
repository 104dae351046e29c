SELECT filename, versions, line_no, feed, translate(text, chr(13) || chr(10), '  ') AS text
FROM latest_texts
JOIN (SELECT filename, count(text) AS versions FROM transcripts GROUP BY filename) USING (filename)
ANTI JOIN completed_keys USING (filename)
