-- uses: long_dataset
SELECT * FROM (
    SELECT launch_id, norad_cat_id, epoch, xsectmax, xsectmin, mass, span, antennas, pannels, rods, volume, rcs_size,
        simx, simy, simz, errorx, errory, errorz, overallcovariance
    FROM long_dataset
    WHERE overallcovariance < 5
)
WHERE COLUMNS(*) IS NOT NULL
