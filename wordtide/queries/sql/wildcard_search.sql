SELECT gram, sum(uses)::BIGINT AS uses, count(*) AS texts, sum(uses) / sum(sum(uses)) OVER () AS share
FROM grams WHERE regexp_full_match(lower(gram), 'the [^ ]+ of') GROUP BY gram
