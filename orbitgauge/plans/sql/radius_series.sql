-- uses: size_study, row_bands
SELECT norad_cat_id, epoch, alt, band AS cohort, coalesce(mass > 100 AND mass < 500, false) AS is_mini
FROM size_study LEFT JOIN row_bands ON band_set = 'cohort' AND norad_cat_id > low AND norad_cat_id < high
