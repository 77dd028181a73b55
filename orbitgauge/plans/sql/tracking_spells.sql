WITH gaps AS (
    SELECT *, (epoch_us(epoch) - epoch_us(lag(epoch) OVER (PARTITION BY norad_cat_id ORDER BY epoch))) / 1e6 AS gap
    FROM (SELECT DISTINCT norad_cat_id, epoch FROM element_sets)
), numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap >= 150000) OVER (PARTITION BY norad_cat_id ORDER BY epoch) AS spell
    FROM gaps
)
SELECT norad_cat_id, spell, min(epoch) AS first_epoch, max(epoch) AS last_epoch, count(*) AS epochs,
    avg(gap) FILTER (gap < 150000) AS mean_gap, max(gap) FILTER (gap >= 150000) AS outage_before
FROM numbered
GROUP BY ALL
