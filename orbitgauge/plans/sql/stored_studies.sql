-- uses: short_gap_study, drag_study, size_study, ml_dataset
SELECT study, launch_id, satno, cosparid, name, objectclass, shape, mass, width, height, depth, diameter, span,
    xsectmin, xsectavg, xsectmax, antennas, pannels, rods, volume, norad_cat_id, epoch,
    object_name, rcs_size, eccentricity, bstar, inclination, apoapsis, periapsis, deltat,
    COLUMNS('^(error|overall|sim|actual)'), sqrt(actualx ** 2 + actualy ** 2 + actualz ** 2) AS alt
FROM (
    SELECT 'short_gap' AS study, norad_cat_id, epoch FROM short_gap_study
    UNION ALL SELECT 'drag', norad_cat_id, epoch FROM drag_study
    UNION ALL SELECT 'size', norad_cat_id, epoch FROM size_study
    UNION ALL SELECT 'learning', norad_cat_id, epoch FROM ml_dataset
)
JOIN long_dataset USING (norad_cat_id, epoch)
