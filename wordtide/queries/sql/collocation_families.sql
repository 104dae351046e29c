WITH RECURSIVE links AS (
    SELECT unnest([word1, word2]) AS word, unnest([word2, word1]) AS neighbour FROM pair_totals
    WHERE uses >= 5 AND word1 <> word2 AND 10 * uses >= first_uses + second_uses
),
reached AS (
    SELECT word, word AS relative FROM links
    UNION SELECT reached.word, neighbour FROM reached JOIN links ON links.word = relative
)
SELECT word, min(relative) AS family, count(*) OVER (PARTITION BY min(relative)) AS family_size
FROM reached GROUP BY word
