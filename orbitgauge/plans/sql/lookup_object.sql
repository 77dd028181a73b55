-- uses: size_study
SELECT launch_id, norad_cat_id, epoch, name, deltat, overallcovariance, alt
FROM size_study
WHERE norad_cat_id = (SELECT norad_cat_id FROM size_study GROUP BY 1 ORDER BY count(*) DESC, norad_cat_id LIMIT 1)
