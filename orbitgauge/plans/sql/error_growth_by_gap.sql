-- uses: drag_study
SELECT CASE WHEN bstar < 0.0001 THEN 'low' WHEN bstar < 0.001 THEN 'middle' ELSE 'high' END AS drag_class,
    floor(deltat / 3600)::INT AS gap_hours, count(*) AS n_rows, avg(overallcovariance) AS mean_error,
    sqrt(avg(erroralong ** 2)) AS rms_along, sqrt(avg(errorcross ** 2)) AS rms_cross,
    sqrt(avg(errorradial ** 2)) AS rms_radial
FROM drag_study
GROUP BY ALL
