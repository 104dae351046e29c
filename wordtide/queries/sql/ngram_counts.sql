SELECT filename, n, gram, uses FROM grams
