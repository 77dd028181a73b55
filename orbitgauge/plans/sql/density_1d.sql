-- uses: short_gap_study
WITH grids AS (
    SELECT name, stddev_samp(overallcovariance) * pow(count(*), -0.2) AS h,
        min(overallcovariance) AS low, max(overallcovariance) AS high, unnest(range(200))::INT AS point
    FROM short_gap_study
    GROUP BY name
    HAVING count(DISTINCT overallcovariance) > 1
), points AS (
    SELECT *, low - 3 * h + (high - low + 6 * h) * point / 199 AS x FROM grids
)
SELECT name, point, x, avg(exp(-0.5 * ((x - overallcovariance) / h) ** 2) / (h * sqrt(2 * pi()))) AS density
FROM points JOIN short_gap_study USING (name)
GROUP BY ALL
