-- uses: banded_rows, plotted_values
SELECT band_set, band, x_name, y_name, norad_cat_id, banded_rows.epoch, xs.amount AS x, ys.amount AS y
FROM banded_rows
JOIN (VALUES
    ('volume', 'overallcovariance', 'eccentricity'), ('volume', 'overallcovariance', 'deltat'),
    ('volume', 'erroralong', 'bstar'),
    ('area', 'overallcovariance', 'eccentricity'), ('area', 'bstar', 'alt'), ('area', 'erroralong', 'bstar'),
    ('area', 'erroralong', 'alt'),
    ('cohort', 'norad_cat_id', 'deltat')
) charts(band_set, x_name, y_name) USING (band_set)
JOIN plotted_values xs ON xs.object = norad_cat_id AND xs.epoch = banded_rows.epoch AND xs.quantity = x_name
JOIN plotted_values ys ON ys.object = norad_cat_id AND ys.epoch = banded_rows.epoch AND ys.quantity = y_name
