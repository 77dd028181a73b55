-- uses: scan_element_files
WITH good AS (
    SELECT download_id, count(*) AS good, min(epoch) AS first_epoch, max(epoch) AS last_epoch
    FROM scan_element_files GROUP BY ALL
), present AS (
    SELECT download_id, count(*) - 1 AS records
    FROM download_lines JOIN download_headers USING (download_id) GROUP BY ALL
)
SELECT download_id, norad_cat_id, CASE
        WHEN http_status != 200 THEN 'http_error' WHEN body IS NULL OR length(body) <= 2 THEN 'empty'
        WHEN records IS NULL THEN 'bad_header' WHEN good.good IS NULL THEN 'no_records'
        WHEN good.good < records THEN 'partial' ELSE 'ok' END AS outcome,
    coalesce(good.good, 0) AS good_records, coalesce(records, 0) - good_records AS bad_records, first_epoch, last_epoch
FROM element_files LEFT JOIN good USING (download_id) LEFT JOIN present USING (download_id)
