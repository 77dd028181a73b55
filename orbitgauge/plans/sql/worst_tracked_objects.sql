-- uses: size_study
SELECT launch_id, (row_number() OVER (PARTITION BY launch_id ORDER BY mean_error DESC, norad_cat_id))::INT AS place,
    norad_cat_id, n_rows, mean_error, launch_mean_error
FROM (
    SELECT launch_id, norad_cat_id, count(*) AS n_rows, avg(overallcovariance) AS mean_error
    FROM size_study GROUP BY ALL
)
JOIN (SELECT launch_id, avg(overallcovariance) AS launch_mean_error FROM size_study GROUP BY ALL) USING (launch_id)
QUALIFY place <= 3
