-- uses: download_records
SELECT * EXCLUDE (line_number) FROM download_records
