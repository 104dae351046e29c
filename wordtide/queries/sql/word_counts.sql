SELECT word, uses FROM word_totals
