-- Each row of the size study, once for every band that holds it.
-- uses: size_study, row_bands
SELECT * FROM (
    SELECT *, unnest(['volume', 'area', 'cohort']) AS band_set, unnest([volume, xsectavg, norad_cat_id]) AS size
    FROM size_study
)
JOIN row_bands USING (band_set)
WHERE size > low AND size < high
