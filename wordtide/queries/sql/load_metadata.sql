SELECT doc_id, nwords, by_series.value_id AS series__id, by_speaker.value_id AS speaker__id,
    air_date_year, air_date_month, air_date_week, air_date_day
FROM records JOIN doc_ids USING (filename)
LEFT JOIN (
    SELECT filename, count(*) AS nwords FROM doc_tokens JOIN word_list ON token = word GROUP BY ALL
) USING (filename)
JOIN dictionaries AS by_series
    ON by_series.field_name = 'series' AND by_series.field_value IS NOT DISTINCT FROM series
JOIN dictionaries AS by_speaker
    ON by_speaker.field_name = 'speaker' AND by_speaker.field_value IS NOT DISTINCT FROM speaker
