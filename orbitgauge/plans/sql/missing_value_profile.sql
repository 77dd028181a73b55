-- uses: long_dataset
WITH features AS (
    SELECT * FROM unnest([
        'xsectmax', 'xsectmin', 'mass', 'span', 'antennas', 'pannels', 'rods', 'volume', 'rcs_size',
        'simx', 'simy', 'simz'
    ]) WITH ORDINALITY listed(feature, place)
), gaps AS (
    SELECT norad_cat_id,
        [xsectmax, xsectmin, mass, span, antennas, pannels, rods, volume, length(rcs_size), simx, simy, simz]
        AS cells
    FROM long_dataset
    WHERE overallcovariance < 5
)
SELECT feature, count(cells) AS missing_rows, count(DISTINCT norad_cat_id) AS missing_objects,
    count(*) FILTER (list_count(cells) = 11) AS sole_cause_rows,
    (SELECT count(*) FROM gaps) AS total_rows, (SELECT count(*) FROM gaps WHERE list_count(cells) = 12) AS complete_rows
FROM features LEFT JOIN gaps ON cells[place] IS NULL
GROUP BY feature
