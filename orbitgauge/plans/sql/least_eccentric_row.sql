-- uses: drag_study
SELECT launch_id, norad_cat_id, epoch, name, eccentricity, bstar, overallcovariance
FROM drag_study JOIN launch_positions USING (launch_id)
WHERE eccentricity IS NOT NULL
ORDER BY eccentricity, first_position, norad_cat_id, epoch
LIMIT 1
