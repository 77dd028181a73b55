-- uses: launch_residuals
WITH classed AS (
    SELECT launch_id, norad_cat_id, object_id,
        (SELECT bool_or(satno = pair.norad_cat_id) FROM payload_catalog entry
            WHERE entry.launch_id = pair.launch_id AND cosparid = pair.object_id) AS own
    FROM launch_residuals pair
)
SELECT launch_id, norad_cat_id, count(*) AS pairs,
    count(*) FILTER (own) AS own_pairs, count(*) FILTER (NOT own) AS sibling_pairs,
    count(object_id) FILTER (own IS NULL) AS unmatched_pairs, count(*) FILTER (object_id IS NULL) AS missing_pairs
FROM classed
GROUP BY ALL
HAVING own_pairs < pairs
