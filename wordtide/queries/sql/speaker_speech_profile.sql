SELECT speaker, count(*) AS texts, sum(duration)::DOUBLE AS seconds,
    sum(len(list_filter(docs.tokens, lambda t: regexp_matches(t, '^\pL'))))::BIGINT AS words,
    sum(len(list_filter(phone_docs.tokens, lambda t: t = 'SP}')))::BIGINT AS pauses,
    sum(len(list_filter(phone_docs.tokens, lambda t: NOT ends_with(t, '}'))))::BIGINT AS phones,
    60 * words / seconds AS words_per_minute, pauses / nullif(words, 0) AS pauses_per_word
FROM records JOIN docs USING (filename) JOIN phone_docs USING (filename)
WHERE duration > 0 GROUP BY speaker
