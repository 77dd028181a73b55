-- uses: short_gap_study
WITH cells AS (
    FROM (
        SELECT norad_cat_id, epoch,
            COLUMNS(* EXCLUDE (norad_cat_id, epoch, launch_id, cosparid, name, objectclass, shape))::DOUBLE
        -- One row without values keeps every pair of columns in the result, even for an empty study.
        FROM (FROM short_gap_study UNION ALL BY NAME SELECT 0 AS norad_cat_id, TIMESTAMP '-infinity' AS epoch)
    ) UNPIVOT INCLUDE NULLS (amount FOR quantity IN (COLUMNS(* EXCLUDE (norad_cat_id, epoch))))
), paired AS (
    SELECT a.quantity AS column_a, b.quantity AS column_b,
        CASE WHEN b.amount IS NOT NULL THEN a.amount END AS x, CASE WHEN a.amount IS NOT NULL THEN b.amount END AS y
    FROM cells a JOIN cells b USING (norad_cat_id, epoch)
)
SELECT column_a, column_b, count(x) AS n_rows, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM paired
GROUP BY ALL
