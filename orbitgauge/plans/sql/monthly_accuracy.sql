-- uses: tle_residuals
SELECT date_trunc('month', pair.epoch)::DATE AS month_start, coalesce(rcs_size, 'UNKNOWN') AS size_class,
    count(*) AS pairs, count(DISTINCT pair.norad_cat_id) AS objects,
    count(*) FILTER (status != 0) AS failed_pairs, count(*) FILTER (overallcovariance >= 5) AS outlier_pairs,
    avg(overallcovariance) FILTER (overallcovariance < 5) AS mean_error,
    median(overallcovariance) FILTER (overallcovariance < 5) AS median_error
FROM tle_residuals pair JOIN clean_sets USING (gp_id)
GROUP BY ALL
