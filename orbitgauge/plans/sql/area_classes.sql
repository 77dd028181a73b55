-- uses: object_extremes
SELECT band_set, band, count(name) AS satellites, (sum(count(name)) OVER (PARTITION BY band_set))::BIGINT AS set_total
FROM (VALUES
    ('area', 'small', '-inf'::DOUBLE, 0.1::DOUBLE), ('area', 'medium', 0.1000001, 0.5), ('area', 'large', 0.5000001, 2),
    ('subarea', 'small1', '-inf'::DOUBLE, 0.015), ('subarea', 'small2', 0.014, 0.075), ('subarea', 'small3', 0.074, 0.1)
) bands(band_set, band, low, high)
LEFT JOIN object_extremes ON max_xsectavg > low AND max_xsectavg < high
GROUP BY band_set, band
