-- uses: size_study
SELECT name, count(*) AS n_rows, max(mass) AS max_mass, max(volume) AS max_volume, max(xsectavg) AS max_xsectavg,
    max(norad_cat_id) AS max_norad_cat_id, max(shape) AS max_shape,
    min(eccentricity) AS min_eccentricity, min(deltat) AS min_deltat
FROM size_study
WHERE name IS NOT NULL
GROUP BY ALL
