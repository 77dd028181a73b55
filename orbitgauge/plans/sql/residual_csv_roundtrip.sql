-- uses: launch_residuals
SELECT * EXCLUDE (
        launch_id, object_id, object_name, object_type, center_name, country_code, rcs_size,
        tle_line0, tle_line1, tle_line2, tle_line1min1, tle_line2min1),
    nullif(COLUMNS('^(launch_id|object_.*|center_name|country_code|rcs_size|tle_line.*)$'), '')
FROM launch_residuals
