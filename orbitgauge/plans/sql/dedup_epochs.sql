-- uses: kept_sets
SELECT * EXCLUDE (
    gp_id, creation_date, file, ccsds_omm_vers, comment, originator, ref_frame, time_system,
    mean_element_theory, ephemeris_type, classification_type, site)
FROM kept_sets
