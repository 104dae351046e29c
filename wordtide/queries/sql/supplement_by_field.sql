SELECT filename, speaker, hometown, birth_year, dialect_area, reel, vault FROM supplemented
