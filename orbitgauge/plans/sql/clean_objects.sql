-- The catalog, with NaN as null.
SELECT entry_id, launch_id, satno, cosparid, vimpelid, name, objectclass, shape,
    nullif(COLUMNS('^(mass|width|height|depth|diameter|span|xsect...)$'), 'NaN'::DOUBLE)
FROM space_objects
