SELECT token AS word, count(*) AS uses, count(DISTINCT filename) AS texts,
    count(DISTINCT feed) AS feeds,
    lower(token) IN (SELECT lower(word) FROM word_list) AS other_case_known
FROM doc_tokens JOIN latest_texts USING (filename)
WHERE token NOT IN (SELECT word FROM word_list)
GROUP BY token
