-- uses: scan_catalog_pages, catalog_fetch_audit
WITH trusted AS (
    FROM catalog_fetch_audit WHERE complete QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY launch_id)
), chosen AS (
    SELECT max(page_id) AS page_id FROM usable_answers JOIN trusted USING (fetch_id, launch_id)
    WHERE page_number BETWEEN 1 AND total_pages
    GROUP BY launch_id, page_number
)
SELECT * EXCLUDE (page_id, page_number, position),
    coalesce(try_cast(regexp_extract(shape, '\+ (\d) Ant', 1) AS INT), 0) AS antennas,
    coalesce(try_cast(regexp_extract(shape, '\+ (\d) Pan', 1) AS INT), 0) AS pannels,
    coalesce(try_cast(regexp_extract(shape, '\+ (\d) Rod', 1) AS INT), 0) AS rods,
    height * width * depth AS volume
FROM scan_catalog_pages JOIN chosen USING (page_id)
WHERE objectclass = 'Payload' AND satno >= 1
QUALIFY row_number() OVER (PARTITION BY launch_id, satno ORDER BY page_number DESC, position DESC) = 1
