-- uses: wanted_objects
SELECT launch_id, epoch::DATE AS epoch_day, count(DISTINCT gp_id) AS n_sets, count(DISTINCT norad_cat_id) AS objects,
    count(DISTINCT gp_id) FILTER (creation_date > epoch + INTERVAL 48 HOURS) AS late_sets
FROM element_sets JOIN wanted_objects USING (norad_cat_id)
GROUP BY ALL
