SELECT norad_cat_id, epoch, gp_id, tle_line1, tle_line2, count(*) OVER (PARTITION BY norad_cat_id, epoch) AS deliveries
FROM element_sets
QUALIFY row_number() OVER (PARTITION BY norad_cat_id, epoch ORDER BY gp_id) = 1
