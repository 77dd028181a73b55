-- uses: set_pairs
SELECT norad_cat_id, epoch, gp_id, tle_line1, tle_line2, deltat
FROM kept_sets LEFT JOIN set_pairs USING (norad_cat_id, epoch, gp_id)
QUALIFY epoch = max(epoch) OVER (PARTITION BY norad_cat_id)
