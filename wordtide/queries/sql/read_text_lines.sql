WITH halves AS (
    SELECT line_no, regexp_extract(hex(line), '^((?:..)*?)(09)(.*)$', ['key', 'tab', 'body']) AS part
    FROM text_lines
),
decoded AS (
    SELECT line_no, coalesce(part.tab, '') = '' AS no_tab,
        if(no_tab, NULL, try(decode(unhex(part.key)))) AS filename,
        try(decode(unhex(part.body))) AS body
    FROM halves
)
SELECT line_no,
    CASE WHEN no_tab THEN 'no_tab' WHEN filename IS NULL THEN 'bad_key'
        WHEN body IS NULL THEN 'bad_text' ELSE 'ok' END AS status,
    filename,
    if(filename IS NULL, NULL, coalesce(translate(body, chr(13) || chr(10), '  '), 'BADDATA')) AS text
FROM decoded
