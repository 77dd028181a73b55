-- uses: canonical_order
SELECT row_index, page_start::BIGINT AS page_start, launch_id, norad_cat_id, epoch, overallcovariance
FROM canonical_order
JOIN launch_dataset USING (launch_id, norad_cat_id, epoch)
JOIN (VALUES (0), (300), (700)) starts(page_start) ON row_index BETWEEN page_start AND page_start + 69
