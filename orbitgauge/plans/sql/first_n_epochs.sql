-- uses: size_study
SELECT norad_cat_id, (row_number() OVER (PARTITION BY norad_cat_id ORDER BY epoch))::INT AS point, epoch, alt, deltat
FROM size_study
QUALIFY point <= 100
