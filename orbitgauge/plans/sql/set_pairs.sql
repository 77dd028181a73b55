-- Each kept set with the id and epoch of the one before it.
-- uses: kept_sets
SELECT norad_cat_id, epoch, gp_id,
    lag(gp_id) OVER history AS previous_gp_id,
    lag(epoch) OVER history AS previous_epoch,
    (epoch_us(epoch) - epoch_us(lag(epoch) OVER history)) / 1e6 AS deltat
FROM kept_sets
WINDOW history AS (PARTITION BY norad_cat_id ORDER BY epoch)
QUALIFY previous_gp_id IS NOT NULL
