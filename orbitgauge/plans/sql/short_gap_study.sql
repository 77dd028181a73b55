-- uses: study_candidates
SELECT * EXCLUDE (object_name, eccentricity, bstar, inclination, apoapsis, periapsis, alt)
FROM study_candidates
WHERE overallcovariance < 5 AND deltat < 10000
