WITH near AS (
    SELECT phrase, word, count(*) AS uses, count(*) FILTER (place < first_pos) AS uses_before,
        count(DISTINCT filename) AS texts, sum(count(*)) OVER (PARTITION BY phrase) AS all_near
    FROM phrase_contexts WHERE word IS NOT NULL GROUP BY phrase, word
)
SELECT phrase, word, uses, uses_before, texts, uses / all_near / usual AS lift
FROM near JOIN (SELECT word, uses / sum(uses) OVER () AS usual FROM ranked_words) USING (word)
WHERE uses >= 3
