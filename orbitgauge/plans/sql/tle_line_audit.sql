-- uses: parse_tle_table
SELECT * FROM (
    SELECT gp_id, sets.norad_cat_id, epoch, CASE
        WHEN coalesce(tle_line1, '') = '' OR coalesce(tle_line2, '') = '' THEN 'missing_line'
        WHEN NOT well_formed THEN 'malformed'
        WHEN list_bool_or([
            line[69] != (
                list_sum([if(c = '-', '1', c)::INT FOR c IN regexp_extract_all(line[1:68], '[0-9-]')]) % 10)::VARCHAR
            FOR line IN [tle_line1, tle_line2]]) THEN 'bad_checksum'
        WHEN abs(epoch_us(line_epoch) - epoch_us(epoch)) > 864 THEN 'epoch_mismatch'
    END AS problem
    FROM clean_sets sets JOIN parse_tle_table USING (gp_id)
)
WHERE problem IS NOT NULL
