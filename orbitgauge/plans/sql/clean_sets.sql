-- Every element set once, with NaN as null.
SELECT DISTINCT * EXCLUDE (
        mean_motion, mean_motion_dot, mean_motion_ddot, eccentricity, bstar, inclination, ra_of_asc_node,
        arg_of_pericenter, mean_anomaly, semimajor_axis, period, apoapsis, periapsis),
    nullif(COLUMNS('^(mean_motion.*|eccentricity|bstar|inclination|ra_of_asc_node)$'), 'NaN'::DOUBLE),
    nullif(COLUMNS('^(arg_of_pericenter|mean_anomaly|semimajor_axis|period|apoapsis|periapsis)$'), 'NaN'::DOUBLE)
FROM element_sets
