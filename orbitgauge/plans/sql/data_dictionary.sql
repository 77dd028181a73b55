-- uses: long_dataset
WITH payload AS (
    SELECT to_json(payload_catalog) AS fields FROM payload_catalog JOIN launch_positions USING (launch_id)
    ORDER BY first_position, satno, entry_id LIMIT 1 OFFSET 10
), residual AS (
    SELECT to_json(long_dataset) AS fields FROM long_dataset
    ORDER BY first_position, norad_cat_id, epoch LIMIT 1 OFFSET 10
), sampled AS (
    SELECT *, json_extract(CASE
        WHEN field_group IN ('physical', 'derived') THEN (FROM payload)
        WHEN field_group = 'residual' THEN (FROM residual) END, '/' || field_name) AS sample
    FROM field_notes
)
SELECT field_name, field_group, unit, description,
    CASE WHEN json_type(sample) = 'VARCHAR' AND field_name NOT SIMILAR TO '.*(epoch|_date)' THEN sample ->> '$' END
        AS sample_text,
    CASE WHEN json_type(sample) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN sample::DOUBLE END AS sample_number
FROM sampled
