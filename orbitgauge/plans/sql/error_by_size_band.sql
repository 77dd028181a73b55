-- uses: banded_rows
SELECT band_set, band, count(*) AS n_rows, count(DISTINCT norad_cat_id) AS objects,
    median(overallcovariance) AS median_error, quantile_cont(overallcovariance, 0.95) AS p95_error,
    sqrt(avg(erroralong ** 2)) AS rms_along, sqrt(avg(errorcross ** 2)) AS rms_cross,
    sqrt(avg(errorradial ** 2)) AS rms_radial, avg(deltat) AS mean_deltat
FROM banded_rows
WHERE band_set != 'cohort'
GROUP BY ALL
