-- uses: residual_histories
SELECT * EXCLUDE (previous_epoch) FROM residual_histories WHERE previous_epoch > '2022-01-01' AND epoch < '2023-01-01'
