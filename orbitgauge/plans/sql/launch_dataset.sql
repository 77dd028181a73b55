-- uses: long_dataset
SELECT * EXCLUDE (previous_epoch, first_position) FROM long_dataset WHERE previous_epoch > '2022-01-01'
