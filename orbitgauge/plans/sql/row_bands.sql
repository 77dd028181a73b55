-- The bands that single rows of the size study are sorted into.
SELECT * FROM (VALUES
    ('volume', 'small', '-inf'::DOUBLE, 0.00200001::DOUBLE), ('volume', '3u', 0.0021, 0.00300001),
    ('volume', 'big', 0.0031, 1),
    ('area', 'small', '-inf'::DOUBLE, 0.099999), ('area', 'medium', 0.1000001, 0.5), ('area', 'large', 0.5000001, 2.8),
    ('cohort', 'old', '-inf'::DOUBLE, 40000), ('cohort', 'middle', 40000, 46000), ('cohort', 'recent', 46000, 52000)
) bands(band_set, band, low, high)
