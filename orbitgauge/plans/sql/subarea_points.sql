-- uses: size_study
SELECT band, norad_cat_id, epoch, name, xsectavg, overallcovariance, eccentricity,
    count(*) OVER (PARTITION BY band) AS band_rows,
    count(DISTINCT norad_cat_id) OVER (PARTITION BY band) AS band_objects
FROM size_study, (VALUES ('small1', '-inf'::DOUBLE, 0.015::DOUBLE), ('small2', 0.014, 0.075), ('small3', 0.074, 0.1))
    bands(band, low, high)
WHERE xsectavg < 0.099999 AND xsectavg > low AND xsectavg < high
