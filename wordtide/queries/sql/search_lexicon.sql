SELECT word_id, word, lower(word) AS lowercase
FROM word_list WHERE length(word) <= 30 AND word_id <= 1500000
