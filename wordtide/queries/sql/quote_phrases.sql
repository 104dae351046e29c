-- This holds while the word list has room for every token, so that no quotation has a gap.
SELECT phrase, filename, first_pos AS pos, n,
    coalesce(string_agg(word, ' ' ORDER BY place) FILTER (place < first_pos), '') AS left_context,
    coalesce(string_agg(word, ' ' ORDER BY place) FILTER (place > first_pos), '') AS right_context,
    speaker, air_date_year
FROM phrase_contexts JOIN records USING (filename)
GROUP BY phrase, filename, first_pos, n, speaker, air_date_year
