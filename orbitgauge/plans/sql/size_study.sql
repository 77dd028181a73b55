-- uses: study_candidates
SELECT * EXCLUDE (object_name)
FROM study_candidates
WHERE deltat > 1 AND deltat < 150000 AND overallcovariance < 5 AND xsectavg > 0.00009999
    AND bstar > 0 AND bstar < 0.007 AND width IS NOT NULL
