-- uses: object_extremes
SELECT band,
    (SELECT count(*) FROM object_extremes WHERE max_mass > low AND max_mass < high) AS satellites,
    (SELECT count(*) FROM size_study WHERE mass > low AND mass < row_high) AS n_rows
FROM (VALUES ('pico', '-inf'::DOUBLE, 1.1, 1.01), ('nano', 1, 11, 11), ('micro', 10, 101, 101), ('mini', 100, 500, 500))
    bands(band, low, high, row_high)
