-- uses: clean_objects, catalog_ingest
WITH kept AS (
    SELECT * EXCLUDE (entry_id) FROM clean_objects
    WHERE objectclass = 'Payload' AND satno >= 1 AND launch_id IS NOT NULL
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY launch_id, satno)
), fresh AS (
    SELECT launch_id, satno, cosparid, vimpelid, name, objectclass, shape, mass, width, height, depth, diameter, span,
        xsectmin, xsectavg, xsectmax
    FROM catalog_ingest
)
SELECT *, 'unchanged' AS action FROM (FROM fresh INTERSECT FROM kept)
UNION ALL SELECT *, 'updated' FROM (FROM fresh EXCEPT FROM kept) SEMI JOIN kept USING (launch_id, satno)
UNION ALL SELECT *, 'inserted' FROM fresh ANTI JOIN kept USING (launch_id, satno)
UNION ALL
SELECT *, if(launch_id IN (SELECT launch_id FROM catalog_fetch_audit WHERE complete), 'deleted', 'kept')
FROM kept ANTI JOIN fresh USING (launch_id, satno)
