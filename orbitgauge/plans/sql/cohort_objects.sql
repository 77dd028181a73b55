-- uses: object_extremes, row_bands
SELECT *, (sum(satellites) OVER ())::BIGINT AS total_satellites
FROM (
    SELECT band AS cohort,
        (SELECT count(*) FROM object_extremes WHERE max_norad_cat_id > low AND max_norad_cat_id < high) AS satellites,
        (SELECT count(*) FROM size_study WHERE norad_cat_id > low AND norad_cat_id < high) AS n_rows,
        (SELECT avg(deltat) FROM size_study WHERE norad_cat_id > low AND norad_cat_id < high) AS mean_deltat
    FROM row_bands
    WHERE band_set = 'cohort'
)
