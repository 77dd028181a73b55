-- uses: ml_dataset, drag_study
SELECT breakdown, category, count(*) AS n_rows, count(DISTINCT norad_cat_id) AS objects,
    CASE WHEN breakdown != 'ml_rcs_size' THEN count(name) END AS named_rows
FROM (
    SELECT 'inlier_shape' AS breakdown, shape AS category, norad_cat_id, name
    FROM long_dataset WHERE overallcovariance < 5
    UNION ALL SELECT 'ml_rcs_size', rcs_size, norad_cat_id, NULL FROM ml_dataset
    UNION ALL SELECT 'drag_shape', shape, norad_cat_id, name FROM drag_study
)
WHERE category IS NOT NULL
GROUP BY breakdown, category
