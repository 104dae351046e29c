WITH features AS (SELECT word FROM doc_words GROUP BY word ORDER BY sum(uses) DESC, word LIMIT 100),
rates AS (
    SELECT filename, speaker, word, coalesce(uses, 0) / nwords AS rate
    FROM (
        SELECT filename, speaker, nwords, unnest((SELECT list(word) FROM features)) AS word
        FROM sized_records WHERE nwords > 0
    )
    LEFT JOIN doc_words USING (filename, word)
),
scores AS (
    SELECT filename, speaker, word, if(
        min(rate) OVER by_word < max(rate) OVER by_word,
        (rate - avg(rate) OVER by_word) / stddev_pop(rate) OVER by_word, 0
    ) AS z
    FROM rates WINDOW by_word AS (PARTITION BY word)
),
profiles AS (
    SELECT speaker, word, avg(z) AS z FROM scores WHERE speaker IS NOT NULL GROUP BY speaker, word
    HAVING count(*) >= 5 AND 1000 * count(*) >= (SELECT count(*) FROM sized_records WHERE nwords > 0)
)
SELECT filename, profiles.speaker, avg(abs(scores.z - profiles.z)) AS distance
FROM scores JOIN profiles USING (word) WHERE scores.speaker IS NULL
GROUP BY filename, profiles.speaker
QUALIFY row_number() OVER (PARTITION BY filename ORDER BY round(distance, 9), profiles.speaker) = 1
