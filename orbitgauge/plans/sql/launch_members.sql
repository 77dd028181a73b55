-- The payloads of every launch, listed or not, that are not ignored.
SELECT DISTINCT launch_id, satno AS norad_cat_id
FROM space_objects ANTI JOIN ignored_objects ON ignored_objects.norad_cat_id = satno
WHERE objectclass = 'Payload' AND satno >= 1
