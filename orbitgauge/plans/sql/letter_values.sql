-- uses: boxed_observations
WITH boxes AS (
    SELECT name, measure, count(*) AS n_rows, list(observed ORDER BY observed) AS sorted,
        unnest(generate_series(1, greatest(1, floor(log2(count(*)))::INT - 3)))::INT AS box
    FROM boxed_observations
    GROUP BY name, measure
), valued AS (
    SELECT *, [
        sorted[floor(p)::BIGINT + 1] + (p - floor(p)) * (sorted[ceil(p)::BIGINT + 1] - sorted[floor(p)::BIGINT + 1])
        FOR p IN [q * (n_rows - 1) FOR q IN [pow(2, -box - 1), 0.5, 1 - pow(2, -box - 1)]]] AS three
    FROM boxes
)
SELECT name, measure, box, n_rows, three[1] AS lower_value, three[2] AS median_value, three[3] AS upper_value
FROM valued
