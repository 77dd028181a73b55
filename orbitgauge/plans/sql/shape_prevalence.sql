-- uses: long_dataset
WITH satellites AS (
    SELECT name, any_value(shape ORDER BY first_position, norad_cat_id, epoch) AS shape, bool_or(status = 0) AS scored
    FROM long_dataset
    GROUP BY name
)
SELECT shape, count(*) FILTER (scored) AS satellites,
    100 * count(*) FILTER (scored) / (SELECT count(*) FROM satellites) AS percentage
FROM satellites
WHERE name IS NOT NULL AND shape IS NOT NULL
GROUP BY shape
