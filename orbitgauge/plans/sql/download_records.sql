-- The good records of all downloads, typed, with their line numbers.
-- uses: download_headers
WITH cells AS (
    SELECT download_id, line_number, unnest(header) AS name, nullif(unnest(fields), '') AS cell
    FROM download_lines JOIN download_headers USING (download_id)
    WHERE line_number > 1 AND len(fields) = len(header)
), texts AS (
    PIVOT cells ON name IN (
        'gp_id', 'norad_cat_id', 'epoch', 'creation_date', 'object_id', 'object_name', 'object_type', 'center_name',
        'country_code', 'rcs_size', 'mean_motion', 'mean_motion_dot', 'mean_motion_ddot', 'eccentricity', 'bstar',
        'inclination', 'ra_of_asc_node', 'arg_of_pericenter', 'mean_anomaly', 'semimajor_axis', 'period', 'apoapsis',
        'periapsis', 'element_set_no', 'rev_at_epoch', 'launch_date', 'decay_date', 'tle_line0', 'tle_line1',
        'tle_line2', 'file', 'ccsds_omm_vers', 'comment', 'originator', 'ref_frame', 'time_system',
        'mean_element_theory', 'ephemeris_type', 'classification_type', 'site')
    USING first(cell) GROUP BY download_id, line_number
), typed AS (
    SELECT download_id, line_number,
        try_cast(COLUMNS('^(gp_id|norad_cat_id|element_set_no|rev_at_epoch|file)$') AS BIGINT),
        try_cast(COLUMNS('^(epoch|creation_date)$') AS TIMESTAMP),
        try_cast(COLUMNS('^(launch|decay)_date$') AS DATE),
        nullif(try_cast(COLUMNS(
            '^(mean_(motion.*|anomaly)|eccentricity|bstar|inclination|(ra|arg)_of_.*|semimajor_axis|period|.*apsis)$'
        ) AS DOUBLE), 'NaN'::DOUBLE),
        COLUMNS('^(object_.*|center_name|country_code|rcs_size|tle_line.|ccsds_omm_vers|comment|originator)$'),
        COLUMNS('^(ref_frame|time_system|mean_element_theory|ephemeris_type|classification_type|site)$')
    FROM texts
)
SELECT * FROM typed WHERE gp_id IS NOT NULL AND norad_cat_id IS NOT NULL AND epoch IS NOT NULL
