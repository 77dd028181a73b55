-- The set with the lowest id of each object and epoch.
-- uses: clean_sets
SELECT * FROM clean_sets QUALIFY row_number() OVER (PARTITION BY norad_cat_id, epoch ORDER BY gp_id) = 1
