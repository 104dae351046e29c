SELECT doc_id, pos, value_id AS genre__id, genre
FROM genre_rows JOIN doc_ids USING (filename)
JOIN dictionaries ON field_name = 'genre' AND field_value = genre
