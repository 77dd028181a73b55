-- uses: payload_catalog, launch_positions
SELECT launch_id, coalesce(list(satno ORDER BY satno) FILTER (satno IS NOT NULL), []) AS satnos,
    count(satno) AS objects, (SELECT count(*) FROM payload_catalog) AS total_objects
FROM launch_positions LEFT JOIN payload_catalog USING (launch_id)
GROUP BY launch_id
