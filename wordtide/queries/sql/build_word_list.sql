SELECT word_id, word, uses FROM ranked_words
