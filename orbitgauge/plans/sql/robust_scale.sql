-- uses: ml_dataset
WITH coded AS (
    SELECT *, (dense_rank() OVER (ORDER BY rcs_size) - 1)::INT AS rcs_code FROM ml_dataset
), cells AS (
    UNPIVOT (SELECT * REPLACE (rcs_code::DOUBLE AS rcs_size) FROM coded)
    ON xsectmax, xsectmin, mass, span, antennas, pannels, rods, volume, rcs_size, simx, simy, simz
    INTO NAME feature VALUE x
), spreads AS (
    SELECT feature, median(x) AS centre, quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS spread
    FROM cells GROUP BY ALL
)
PIVOT (SELECT *, (x - centre) / if(spread = 0, 1, spread) AS scaled FROM cells JOIN spreads USING (feature))
ON feature IN (
    'xsectmax', 'xsectmin', 'mass', 'span', 'antennas', 'pannels', 'rods', 'volume', 'rcs_size', 'simx', 'simy', 'simz')
USING first(scaled)
GROUP BY norad_cat_id, epoch, rcs_code, errorx, errory, errorz
