-- uses: study_candidates
SELECT * EXCLUDE (inclination, apoapsis, periapsis)
FROM study_candidates
WHERE deltat > 1 AND deltat < 150000 AND overallcovariance < 10 AND bstar > 0 AND mass > 0.1
