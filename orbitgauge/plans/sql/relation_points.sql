-- uses: short_gap_study, drag_study, size_study, plotted_values
WITH members AS (
    SELECT 'short_gap' AS study, norad_cat_id, epoch, name FROM short_gap_study
    UNION ALL SELECT 'drag', norad_cat_id, epoch, name FROM drag_study
    UNION ALL SELECT 'size', norad_cat_id, epoch, name FROM size_study
), charts AS (
    SELECT study, x_name, unnest(y_names) AS y_name FROM (VALUES
        ('short_gap', 'deltat', ['overallcovariance']), ('short_gap', 'errorradial', ['errorcross']),
        ('drag', 'bstar', ['errorx', 'errory', 'errorz', 'alt']), ('drag', 'xsectmax', ['alt']),
        ('drag', 'eccentricity', ['erroralong', 'errorcross', 'errorradial', 'errorx', 'errory', 'errorz']),
        ('size', 'bstar', ['alt']), ('size', 'erroralong', ['alt'])
    ) listed(study, x_name, y_names)
)
SELECT study, x_name, y_name, norad_cat_id, members.epoch, name, xs.amount AS x, ys.amount AS y
FROM members
JOIN charts USING (study)
JOIN plotted_values xs ON xs.object = norad_cat_id AND xs.epoch = members.epoch AND xs.quantity = x_name
JOIN plotted_values ys ON ys.object = norad_cat_id AND ys.epoch = members.epoch AND ys.quantity = y_name
