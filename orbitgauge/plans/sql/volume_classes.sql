-- uses: object_extremes
SELECT band, band_group, count(name) AS satellites,
    (sum(count(name)) OVER (PARTITION BY band_group))::BIGINT AS group_satellites
FROM (VALUES
    ('small', 'pocket', '-inf'::DOUBLE, 0.0001250000001::DOUBLE), ('small', '1u', 0.0001251, 0.001000001),
    ('small', '2u', 0.0011, 0.00200001), ('3u', '3u', 0.0021, 0.003000001), ('big', '6u', 0.0031, 0.006000001),
    ('big', '12u', 0.0061, 0.012000001), ('big', '16u', 0.0121, 0.016000001), ('big', '27u', 0.0161, 0.02700001),
    ('big', 'large1', 0.0271, 0.200001), ('big', 'large2', 0.21, 0.40001), ('big', 'large3', 0.41, 1.000001)
) bands(band_group, band, low, high)
LEFT JOIN object_extremes ON max_volume > low AND max_volume < high
GROUP BY band, band_group
