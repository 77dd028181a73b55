-- Residuals since 2016 beside the latest catalog entry that their designator names, in the object's
-- last listed launch.
-- uses: residual_histories, launch_positions
WITH owners AS (
    SELECT * FROM wanted_objects JOIN launch_positions USING (launch_id)
    QUALIFY last_position = max(last_position) OVER (PARTITION BY norad_cat_id)
), entries AS (
    SELECT * FROM payload_catalog QUALIFY entry_id = max(entry_id) OVER (PARTITION BY launch_id, cosparid)
)
SELECT entries.* EXCLUDE (entry_id), pair.* EXCLUDE (launch_id, object_id), first_position
FROM residual_histories pair
JOIN owners ON owners.launch_id = pair.launch_id AND owners.norad_cat_id = pair.norad_cat_id
JOIN entries ON entries.launch_id = pair.launch_id AND entries.cosparid = pair.object_id
WHERE previous_epoch > '2016-01-01' AND epoch < '2023-01-01'
