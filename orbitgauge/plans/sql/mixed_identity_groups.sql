WITH RECURSIVE carried AS (
    SELECT DISTINCT norad_cat_id, object_id FROM element_sets WHERE object_id NOT IN ('', 'UNKNOWN')
), reached(norad_cat_id, other) AS (
    SELECT DISTINCT norad_cat_id, norad_cat_id FROM element_sets
    UNION
    SELECT reached.norad_cat_id, onward.norad_cat_id
    FROM reached
    JOIN carried here ON here.norad_cat_id = reached.other
    JOIN carried onward ON onward.object_id = here.object_id
)
SELECT norad_cat_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
