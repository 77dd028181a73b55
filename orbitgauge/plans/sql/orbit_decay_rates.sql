-- uses: size_study
SELECT norad_cat_id, count(*) AS n_rows,
    regr_slope(alt, (epoch_us(epoch) - epoch_us(TIMESTAMP '2022-01-01')) / 86400e6) AS km_per_day,
    avg(alt) AS mean_alt, avg(bstar) AS mean_bstar, avg(xsectavg) AS mean_xsectavg
FROM size_study
GROUP BY norad_cat_id
HAVING max(epoch) >= min(epoch) + INTERVAL 24 HOURS
