-- uses: size_study
SELECT count(*) AS n_rows, count(name) AS named_rows, avg(xsectavg) AS mean_xsectavg FROM size_study
