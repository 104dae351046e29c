SELECT filename, COLUMNS('^air_date_'), series, speaker, reel, duration, searchstring FROM records
