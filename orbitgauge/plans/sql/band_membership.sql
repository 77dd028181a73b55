-- uses: size_study
WITH sizes AS (
    SELECT *, unnest(['mass', 'volume', 'xsectavg']) AS measured, unnest([mass, volume, xsectavg]) AS size
    FROM size_study
)
SELECT band_id, band_set, band, count(size) AS n_rows, count(DISTINCT norad_cat_id) AS objects,
    avg(overallcovariance) AS mean_error
FROM band_ranges
LEFT JOIN sizes ON measured = measure
    AND size > coalesce(nullif(lower_bound, 'NaN'::DOUBLE), '-inf'::DOUBLE)
    AND size < coalesce(nullif(upper_bound, 'NaN'::DOUBLE), 'inf'::DOUBLE)
GROUP BY ALL
