-- The headers that name all three key columns, in lower case.
-- uses: download_lines
SELECT download_id, [lower(field) FOR field IN fields] AS header
FROM download_lines
WHERE line_number = 1 AND list_has_all(header, ['gp_id', 'norad_cat_id', 'epoch'])
