-- The payloads of the listed launches that are not ignored.
-- uses: payload_catalog
SELECT DISTINCT launch_id, satno AS norad_cat_id
FROM payload_catalog ANTI JOIN ignored_objects ON ignored_objects.norad_cat_id = satno
