-- uses: tle_residuals
SELECT status, count(*) AS pairs, count(DISTINCT norad_cat_id) AS objects,
    (SELECT count(*) FROM tle_residuals good WHERE good.status = 0 AND good.norad_cat_id IN (
        SELECT norad_cat_id FROM tle_residuals same WHERE same.status = listed.status)) AS good_pairs_of_objects,
    min(epoch) AS first_epoch, max(epoch) AS last_epoch
FROM tle_residuals listed
GROUP BY status
