-- uses: clean_sets, download_records
WITH latest AS (
    SELECT * EXCLUDE (download_id, line_number) FROM download_records
    QUALIFY row_number() OVER (PARTITION BY gp_id ORDER BY download_id DESC, line_number DESC) = 1
), revised AS (
    SELECT archived.* REPLACE (
        coalesce(latest.object_name, archived.object_name) AS object_name,
        coalesce(latest.rcs_size, archived.rcs_size) AS rcs_size,
        coalesce(latest.decay_date, archived.decay_date) AS decay_date)
    FROM clean_sets archived LEFT JOIN latest USING (gp_id)
)
SELECT *, 'inserted' AS action FROM latest ANTI JOIN clean_sets USING (gp_id)
UNION ALL BY NAME SELECT *, 'updated' AS action FROM (FROM revised EXCEPT FROM clean_sets)
UNION ALL BY NAME SELECT *, 'unchanged' AS action FROM (FROM revised INTERSECT FROM clean_sets)
