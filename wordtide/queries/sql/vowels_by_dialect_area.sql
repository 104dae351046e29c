WITH counted AS (
    SELECT dialect_area, token[3]::INT AS stress, token[:2] AS vowel, count(*) AS uses,
        count(DISTINCT speaker) AS speakers
    FROM phone_tokens JOIN supplemented USING (filename)
    WHERE regexp_full_match(token, '[A-Z]{2}[012][^\pL\p{Nl}\pM\p{Nd}\p{Pc}\x{200C}\x{200D}]?')
    GROUP BY ALL
)
SELECT *, uses / sum(uses) OVER (PARTITION BY dialect_area, stress) AS share FROM counted
