-- uses: tle_residuals
SELECT * FROM tle_residuals
