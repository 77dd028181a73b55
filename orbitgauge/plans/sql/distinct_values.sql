-- uses: long_dataset
SELECT column_name, counted.* FROM (
    UNPIVOT (
        SELECT {'distinct_count': count(DISTINCT [COLUMNS(*)]), 'has_null': count(COLUMNS(*)) < count(*)}
        FROM (SELECT name, norad_cat_id, launch_id, shape, rcs_size FROM long_dataset)
    ) ON COLUMNS(*) INTO NAME column_name VALUE counted
)
