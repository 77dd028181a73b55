-- uses: clean_sets
WITH shaped AS (
    SELECT gp_id, norad_cat_id, tle_line1, tle_line2, coalesce(
        regexp_matches(tle_line1, '^1 .{16}\d{5}\.\d{8} [ +-]\.\d{8}( [ +-]\d{5}[+-]\d){2} .{7}')
        AND regexp_matches(tle_line2,
            replace('^2 .{5} A A \d{7} A A [ \d]\d\.\d{8}.{6}', 'A', '(  \d| \d\d|\d{3})\.\d{4}'))
        AND try_cast(tle_line2[53:63] AS DOUBLE) > 0, false) AS well_formed
    FROM clean_sets
), readable AS (
    SELECT gp_id, norad_cat_id, well_formed,
        CASE WHEN well_formed THEN tle_line1 END AS one, CASE WHEN well_formed THEN tle_line2 END AS two
    FROM shaped
)
SELECT gp_id, norad_cat_id, well_formed,
    make_timestamp(one[19:20]::INT + if(one[19:20]::INT >= 57, 1900, 2000), 1, 1, 0, 0, 0)
        + to_microseconds((replace(one[21:32], '.', '')::BIGINT - 100000000) * 864) AS line_epoch,
    one[34:43]::DOUBLE AS mean_motion_dot,
    (one[45] || '0.' || one[46:50] || 'e' || one[51:52])::DOUBLE AS mean_motion_ddot,
    (one[54] || '0.' || one[55:59] || 'e' || one[60:61])::DOUBLE AS bstar,
    CASE WHEN regexp_full_match(one[65:68], ' *\d+') THEN one[65:68]::BIGINT END AS element_set_no,
    two[9:16]::DOUBLE AS inclination,
    two[18:25]::DOUBLE AS ra_of_asc_node,
    ('0.' || two[27:33])::DOUBLE AS eccentricity,
    two[35:42]::DOUBLE AS arg_of_pericenter,
    two[44:51]::DOUBLE AS mean_anomaly,
    two[53:63]::DOUBLE AS mean_motion,
    CASE WHEN regexp_full_match(two[64:68], ' *\d+') THEN two[64:68]::BIGINT END AS rev_at_epoch
FROM readable
