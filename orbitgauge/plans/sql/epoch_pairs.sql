-- uses: set_pairs
SELECT pair.norad_cat_id, pair.epoch, previous_epoch, later.tle_line1, later.tle_line2,
    earlier.tle_line1 AS tle_line1min1, earlier.tle_line2 AS tle_line2min1, deltat
FROM set_pairs pair
JOIN kept_sets later ON later.gp_id = pair.gp_id
JOIN kept_sets earlier ON earlier.gp_id = pair.previous_gp_id
