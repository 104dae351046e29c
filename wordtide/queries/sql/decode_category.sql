SELECT row_number() OVER (ORDER BY count(*) DESC, speaker NULLS LAST) AS speaker__id,
    count(*) AS texts, sum(duration)::DOUBLE AS seconds, speaker
FROM first_rows GROUP BY speaker
