-- uses: size_study
SELECT name, count(*) AS n_rows, avg(deltat) AS mean_deltat, max(overallcovariance) AS max_error
FROM size_study
WHERE xsectavg < 0.099999 AND name IS NOT NULL
GROUP BY ALL
