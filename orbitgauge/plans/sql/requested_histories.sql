-- uses: launch_members
SELECT request_id, launch_id, count(DISTINCT member.norad_cat_id) AS objects,
    count(DISTINCT seen.norad_cat_id) AS objects_with_data, count(epoch) AS epochs,
    min(epoch) AS first_epoch, max(epoch) AS last_epoch
FROM refresh_requests
LEFT JOIN launch_members member USING (launch_id)
LEFT JOIN (SELECT DISTINCT norad_cat_id, epoch FROM element_sets) seen
    ON seen.norad_cat_id = member.norad_cat_id AND epoch > window_start::DATE AND epoch < window_end::DATE
GROUP BY ALL
