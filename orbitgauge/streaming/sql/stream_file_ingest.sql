-- uses: download_records
SELECT gp_id, norad_cat_id, epoch, object_name, rcs_size, decay_date, tle_line1, tle_line2,
    min(download_id) OVER same AS first_download_id, max(download_id) OVER same AS last_download_id,
    count(*) OVER same AS deliveries
FROM download_records
WINDOW same AS (PARTITION BY gp_id)
QUALIFY row_number() OVER (PARTITION BY gp_id ORDER BY download_id DESC, line_number DESC) = 1
