-- uses: launch_residuals
WITH counted AS (
    SELECT *,
        (SELECT count(DISTINCT epoch) FROM element_sets sets
            WHERE sets.norad_cat_id = wanted.norad_cat_id AND epoch > '2022-01-01' AND epoch < '2023-01-01') AS epochs,
        (SELECT count(*) FROM launch_residuals pair
            WHERE pair.launch_id = wanted.launch_id AND pair.norad_cat_id = wanted.norad_cat_id AND status != 0
        ) AS failed_pairs
    FROM wanted_objects wanted
)
SELECT *, CASE epochs WHEN 0 THEN 'no_data' WHEN 1 THEN 'single_epoch' ELSE 'propagation_error' END AS reason
FROM counted
WHERE epochs < 2 OR failed_pairs > 0
