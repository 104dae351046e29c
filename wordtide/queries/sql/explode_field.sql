SELECT filename, pos, genre FROM genre_rows
