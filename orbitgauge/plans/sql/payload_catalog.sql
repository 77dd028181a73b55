-- uses: clean_objects
SELECT *,
    coalesce(try_cast(regexp_extract(shape, '\+ (\d) Ant', 1) AS INT), 0) AS antennas,
    coalesce(try_cast(regexp_extract(shape, '\+ (\d) Pan', 1) AS INT), 0) AS pannels,
    coalesce(try_cast(regexp_extract(shape, '\+ (\d) Rod', 1) AS INT), 0) AS rods,
    height * width * depth AS volume
FROM clean_objects
WHERE objectclass = 'Payload' AND satno >= 1 AND launch_id IN (SELECT launch_id FROM launch_list)
