WITH
-- Texts and tokens.
latest_texts AS (
    SELECT * FROM transcripts WHERE filename IS NOT NULL AND text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY line_no DESC) = 1
),
word_splits AS NOT MATERIALIZED (
    SELECT origin, id, regexp_extract_all(
        replace(replace(text, chr(13), ' '), chr(10), ' '),
        '(?i)\$?\p{Nd}+(?:\.\p{Nd}+)?'
        || '|(?:mr|ms|mrs|dr|prof|rev|rep|sen|st|sr|jr|ft|gen|adm|lt|col|etc)\.'
        || '|[a-gjx]#|\p{L}+(?:''s)?|[^\p{L}\p{Z}]'
    ) AS tokens
    FROM (
        SELECT 'text' AS origin, line_no AS id, text FROM transcripts
        UNION ALL SELECT 'search', search_id, phrase FROM saved_searches
    )
),
split_texts AS (SELECT id AS line_no, tokens FROM word_splits WHERE origin = 'text'),
docs AS (SELECT filename, feed, load_no, tokens FROM latest_texts JOIN split_texts USING (line_no)),
line_tokens AS (
    SELECT line_no, generate_subscripts(tokens, 1)::INT AS pos, unnest(tokens) AS token
    FROM split_texts
),
doc_tokens AS (SELECT filename, pos, token FROM latest_texts JOIN line_tokens USING (line_no)),
phone_docs AS (
    SELECT filename, regexp_extract_all(
        text, '[\pL\p{Nl}\pM\p{Nd}\p{Pc}\x{200C}\x{200D}]+[^\t-\r\x{85}\pZ]?'
    ) AS tokens
    FROM phone_transcripts WHERE filename IS NOT NULL AND text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY line_no DESC) = 1
),
phone_tokens AS (
    SELECT filename, generate_subscripts(tokens, 1)::INT AS pos, unnest(tokens) AS token
    FROM phone_docs
),
word_totals AS (SELECT token AS word, count(*) AS uses FROM doc_tokens GROUP BY token),
ranked_words AS (
    SELECT row_number() OVER (ORDER BY uses DESC, word DESC) AS word_id, word, uses
    FROM word_totals QUALIFY word_id <= 1000000
),

-- Records and their time buckets.
first_rows AS (
    SELECT *, CASE WHEN regexp_full_match(air_date, ' *[0-9]{1,18} *(- *[0-9]{1,18} *)*')
        THEN string_split(replace(air_date, ' ', ''), '-')::BIGINT[] END AS parts
    FROM catalog_records WHERE filename IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY line_no) = 1
),
dated_rows AS (
    SELECT *,
        CASE WHEN parts[1] BETWEEN 1 AND 9999 THEN try(make_date(parts[1], parts[2], 1)) END
            AS month_start,
        CASE WHEN parts[1] BETWEEN 1 AND 9999 THEN try(make_date(parts[1], parts[2], parts[3])) END
            AS aired
    FROM first_rows
),
records AS (
    SELECT line_no, filename, series, speaker, genre, reel, duration, searchstring,
        parts[1] AS air_date_year,
        month_start - DATE '0001-01-01' + 367 AS air_date_month,
        (aired - DATE '0001-01-01') // 7 * 7 AS air_date_week,
        aired - DATE '0001-01-01' AS air_date_day,
        dayofyear(aired) AS air_date_day_year,
        parts[2] AS air_date_month_year,
        parts[3] AS air_date_day_month,
        dayofyear(aired) // 7 AS air_date_week_year,
        year(month_start) * 12 + month(month_start) AS month_no
    FROM dated_rows
),
doc_ids AS (
    SELECT doc_id, filename, false AS is_new FROM id_registry
    UNION ALL
    SELECT (SELECT coalesce(max(doc_id), 0) FROM id_registry) + row_number() OVER (ORDER BY line_no),
        filename, true
    FROM first_rows ANTI JOIN id_registry USING (filename)
),
genre_rows AS (
    SELECT * FROM (
        SELECT filename, generate_subscripts(genre, 1)::INT AS pos, unnest(genre) AS genre
        FROM first_rows
    ) WHERE genre IS NOT NULL
),
category_values AS (
    SELECT filename, 'series' AS field_name, series AS field_value FROM first_rows
    UNION ALL SELECT filename, 'speaker', speaker FROM first_rows
    UNION ALL SELECT filename, 'genre', genre FROM genre_rows
),
dictionaries AS (
    SELECT field_name,
        row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, field_value NULLS LAST)
            AS value_id,
        field_value, count(*) AS uses
    FROM category_values GROUP BY field_name, field_value
),

-- The index in readable form: catalogued documents, counted within the ranked words.
kept_tokens AS (
    SELECT filename, pos, word
    FROM doc_tokens SEMI JOIN first_rows USING (filename) LEFT JOIN ranked_words ON token = word
),
runs AS (
    SELECT filename, unnest([1, 2, 3, 4, 5, 6]) AS n, unnest([g1, g2, g3, g4, g5, g6]) AS gram
    FROM (
        SELECT filename, word AS g1,
            g1 || ' ' || lead(word, 1) OVER text_order AS g2,
            g2 || ' ' || lead(word, 2) OVER text_order AS g3,
            g3 || ' ' || lead(word, 3) OVER text_order AS g4,
            g4 || ' ' || lead(word, 4) OVER text_order AS g5,
            g5 || ' ' || lead(word, 5) OVER text_order AS g6
        FROM kept_tokens WINDOW text_order AS (PARTITION BY filename ORDER BY pos)
    )
),
grams AS (SELECT filename, n, gram, count(*) AS uses FROM runs WHERE gram IS NOT NULL GROUP BY ALL),
doc_words AS (
    SELECT filename, word, count(*) AS uses FROM kept_tokens WHERE word IS NOT NULL GROUP BY ALL
),
doc_pairs AS (
    SELECT filename, word AS word1, lead(word) OVER (PARTITION BY filename ORDER BY pos) AS word2
    FROM kept_tokens QUALIFY word1 IS NOT NULL AND word2 IS NOT NULL
),
pair_totals AS (
    SELECT word1, word2, count(*) AS uses, count(DISTINCT filename) AS texts,
        sum(count(*)) OVER (PARTITION BY word1) AS first_uses,
        sum(count(*)) OVER (PARTITION BY word2) AS second_uses,
        sum(count(*)) OVER () AS all_uses
    FROM doc_pairs GROUP BY word1, word2
),
sized_records AS (
    SELECT records.*, coalesce(nwords, 0) AS nwords, coalesce(test_uses, 0) AS test_uses
    FROM records LEFT JOIN (
        SELECT filename, count(word) AS nwords, count(*) FILTER (word = 'test') AS test_uses
        FROM kept_tokens GROUP BY filename
    ) USING (filename)
),
year_sizes AS (SELECT air_date_year, sum(nwords)::BIGINT AS nwords FROM sized_records GROUP BY ALL),
plausible_uses AS (
    SELECT word, air_date_year, sum(uses)::BIGINT AS uses
    FROM doc_words JOIN records USING (filename)
    WHERE air_date_year BETWEEN 1900 AND 2100 GROUP BY ALL
),
yearly_rates AS (
    SELECT word, all_uses, air_date_year, nwords, coalesce(uses, 0) / nwords AS rate
    FROM (
        SELECT word, sum(uses)::BIGINT AS all_uses,
            unnest((SELECT list(DISTINCT air_date_year) FROM plausible_uses)) AS air_date_year
        FROM plausible_uses GROUP BY word
    )
    JOIN year_sizes USING (air_date_year) LEFT JOIN plausible_uses USING (word, air_date_year)
),

-- Each use of a saved phrase, with a row for each of the five places on either side of it.
phrase_uses AS (
    SELECT phrase, filename, (pos - place + 1)::INT AS first_pos, n
    FROM (
        SELECT DISTINCT phrase, len(tokens)::INT AS n, generate_subscripts(tokens, 1) AS place,
            unnest(tokens) AS word
        FROM saved_searches JOIN word_splits ON origin = 'search' AND id = search_id
    )
    JOIN kept_tokens USING (word) GROUP BY 1, 2, 3, 4 HAVING count(*) = n
),
phrase_contexts AS (
    SELECT phrase, filename, first_pos, n, pos AS place, word
    FROM (
        SELECT *,
            unnest(range(first_pos - 5, first_pos) || range(first_pos + n, first_pos + n + 5)) AS pos
        FROM phrase_uses
    )
    LEFT JOIN kept_tokens USING (filename, pos)
),

-- Every transcript row counted in the ids of the ready-made word list.
coded_windows AS (
    SELECT line_no, word_id AS i1,
        lead(word_id, 1) OVER text_order AS i2, lead(word_id, 2) OVER text_order AS i3,
        lead(word_id, 3) OVER text_order AS i4, lead(word_id, 4) OVER text_order AS i5,
        lead(word_id, 5) OVER text_order AS i6
    FROM line_tokens LEFT JOIN word_list ON token = word
    WINDOW text_order AS (PARTITION BY line_no ORDER BY pos)
),
coded_counts AS (
    SELECT line_no, n, i1 AS w1, if(n > 1, i2, NULL) AS w2, if(n > 2, i3, NULL) AS w3,
        if(n > 3, i4, NULL) AS w4, if(n > 4, i5, NULL) AS w5, if(n > 5, i6, NULL) AS w6,
        count(*) AS uses
    FROM (SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS n FROM coded_windows)
    WHERE i1 IS NOT NULL AND (n < 2 OR i2 IS NOT NULL) AND (n < 3 OR i3 IS NOT NULL)
        AND (n < 4 OR i4 IS NOT NULL) AND (n < 5 OR i5 IS NOT NULL) AND (n < 6 OR i6 IS NOT NULL)
    GROUP BY ALL
),

-- Supplements.
tsv_lines AS (
    SELECT line_no, supplement, string_split(line, chr(9)) AS cells,
        string_split(first_value(line) OVER file_order, chr(9)) AS names
    FROM supplement_lines WHERE ends_with(source_file, '.tsv')
    WINDOW file_order AS (PARTITION BY source_file ORDER BY line_no)
    QUALIFY row_number() OVER file_order > 1
),
tsv_cells AS (
    SELECT line_no, supplement, names[place] AS field_name, cells[place] AS field_value,
        names[place] = names[1] AS is_anchor
    FROM (SELECT *, generate_subscripts(cells, 1) AS place FROM tsv_lines)
    WHERE place <= len(names)
    QUALIFY row_number() OVER (PARTITION BY line_no, field_name ORDER BY place DESC) = 1
),
tsv_records AS (
    SELECT line_no, supplement,
        map_from_entries(list((field_name, nullif(field_value, '')))) AS cell
    FROM tsv_cells GROUP BY line_no, supplement
),
tag_rows AS (
    SELECT line_no, doc_id, cell['tag'] AS tag
    FROM tsv_records JOIN id_registry ON cell['doc_id'] = doc_id::VARCHAR
    WHERE supplement = 'tags' AND cell['tag'] IS NOT NULL
),
supplemented AS (
    SELECT filename, speaker, speakers.cell['hometown'] AS hometown,
        speakers.cell['birth_year'] AS birth_year, towns.cell['dialect_area'] AS dialect_area,
        reel, reels.cell['vault'] AS vault
    FROM first_rows
    LEFT JOIN (
        SELECT cell FROM tsv_records WHERE supplement = 'speakers'
        QUALIFY row_number() OVER (PARTITION BY cell['speaker'] ORDER BY line_no) = 1
    ) AS speakers ON speakers.cell['speaker'] = speaker
    LEFT JOIN (
        SELECT cell FROM tsv_records WHERE supplement = 'towns'
        QUALIFY row_number() OVER (PARTITION BY cell['hometown'] ORDER BY line_no) = 1
    ) AS towns ON towns.cell['hometown'] = speakers.cell['hometown']
    LEFT JOIN (
        SELECT cell FROM tsv_records WHERE supplement = 'reels'
        QUALIFY row_number() OVER (PARTITION BY cell['reel'] ORDER BY line_no) = 1
    ) AS reels ON reels.cell['reel'] = reel::VARCHAR
)
