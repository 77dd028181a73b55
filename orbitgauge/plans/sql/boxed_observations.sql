-- The errors and gaps of the named satellites in the short-gap study.
-- uses: short_gap_study
UNPIVOT (SELECT name, norad_cat_id, epoch, overallcovariance, deltat FROM short_gap_study WHERE name IS NOT NULL)
ON overallcovariance, deltat INTO NAME measure VALUE observed
