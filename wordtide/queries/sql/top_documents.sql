SELECT air_date_year,
    (row_number() OVER (PARTITION BY air_date_year ORDER BY test_uses DESC, nwords, filename))::INT
        AS place,
    filename, test_uses AS hits, nwords, searchstring
FROM sized_records WHERE test_uses > 0 QUALIFY place <= 10
