-- The non-null values of every column that a chart draws, one row each.
-- uses: study_candidates
UNPIVOT (
    SELECT norad_cat_id AS object, epoch, norad_cat_id::DOUBLE AS norad_cat_id, deltat, overallcovariance, bstar, alt,
        xsectmax, eccentricity, COLUMNS('^error')
    FROM study_candidates
) ON COLUMNS(* EXCLUDE (object, epoch)) INTO NAME quantity VALUE amount
