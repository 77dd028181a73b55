-- uses: launch_dataset
SELECT row_number() OVER (ORDER BY first_position, norad_cat_id, epoch) - 1 AS row_index,
    launch_id, norad_cat_id, epoch,
    row_number() OVER (PARTITION BY norad_cat_id ORDER BY epoch) - 1 AS object_index
FROM launch_dataset JOIN launch_positions USING (launch_id)
