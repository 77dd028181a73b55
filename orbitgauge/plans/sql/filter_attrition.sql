-- uses: launch_dataset
WITH verdicts AS (
    SELECT 'short_gap' AS study, [overallcovariance < 5, deltat < 10000] AS passed FROM launch_dataset
    UNION ALL
    SELECT 'drag', [deltat > 1, deltat < 150000, overallcovariance < 10, bstar > 0, mass > 0.1] FROM launch_dataset
    UNION ALL
    SELECT 'size', [
        deltat > 1, deltat < 150000, overallcovariance < 5, xsectavg > 0.00009999, bstar > 0, bstar < 0.007,
        width IS NOT NULL]
    FROM launch_dataset
), steps AS (
    SELECT study, unnest(generate_series(1, tests))::INT AS step
    FROM (VALUES ('short_gap', 2), ('drag', 5), ('size', 7)) studies(study, tests)
)
SELECT study, step,
    count(*) FILTER (len([ok FOR ok IN passed[1:step - 1] IF ok]) = step - 1) AS rows_in,
    count(*) FILTER (len([ok FOR ok IN passed[1:step] IF ok]) = step) AS rows_out
FROM steps LEFT JOIN verdicts USING (study)
GROUP BY ALL
