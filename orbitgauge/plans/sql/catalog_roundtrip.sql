-- uses: payload_catalog
SELECT * REPLACE (
    nullif(launch_id, '') AS launch_id, nullif(cosparid, '') AS cosparid, nullif(name, '') AS name,
    nullif(shape, '') AS shape)
FROM payload_catalog
