-- The dataset's columns that any study keeps, with the orbital radius.
-- uses: launch_dataset
SELECT launch_id, satno, cosparid, name, objectclass, shape, mass, width, height, depth, diameter, span,
    xsectmin, xsectavg, xsectmax, antennas, pannels, rods, volume, norad_cat_id, epoch,
    object_name, eccentricity, bstar, inclination, apoapsis, periapsis, deltat,
    COLUMNS('^(error|overall|sim|actual)'), sqrt(actualx ** 2 + actualy ** 2 + actualz ** 2) AS alt
FROM launch_dataset
