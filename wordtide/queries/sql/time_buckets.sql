SELECT filename, COLUMNS('^air_date_') FROM records
