-- uses: long_dataset
SELECT name,
    any_value(COLUMNS(* EXCLUDE (name, first_position, norad_cat_id)) ORDER BY first_position, norad_cat_id, epoch)
FROM (
    SELECT name, first_position, norad_cat_id, launch_id, satno, cosparid, vimpelid, objectclass, shape, mass, width,
        height, depth, diameter, span, xsectmin, xsectavg, xsectmax, antennas, pannels, rods, volume, rcs_size, epoch
    FROM long_dataset
)
WHERE name IS NOT NULL
GROUP BY name
