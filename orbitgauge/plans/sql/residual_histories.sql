-- The scored pairs of the wanted objects at any time. Those with both epochs in a window are that window's.
-- uses: wanted_objects, dedup_epochs, epoch_pairs, tle_residuals
SELECT launch_id, dedup_epochs.*, previous_epoch, tle_line1min1, tle_line2min1,
    tle_residuals.* EXCLUDE (norad_cat_id, epoch, gp_id, previous_gp_id)
FROM wanted_objects
JOIN dedup_epochs USING (norad_cat_id)
JOIN epoch_pairs USING (norad_cat_id, epoch)
JOIN tle_residuals USING (norad_cat_id, epoch)
