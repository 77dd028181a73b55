-- uses: launch_members, tle_residuals
SELECT launch_id, tle_residuals.* EXCLUDE (gp_id, previous_gp_id)
FROM (FROM refresh_requests QUALIFY request_id = max(request_id) OVER (PARTITION BY launch_id))
JOIN launch_members USING (launch_id)
JOIN tle_residuals USING (norad_cat_id)
JOIN set_pairs USING (norad_cat_id, epoch)
WHERE previous_epoch > window_start::DATE AND epoch < window_end::DATE
