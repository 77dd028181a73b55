-- uses: orbit_states
WITH both_sides AS (
    SELECT pair.*, if(own.status != 0, own.status, sim.status) AS status,
        CASE WHEN sim.status = 0 THEN own.r END AS r, own.v, CASE WHEN own.status = 0 THEN sim.r END AS p, sim.v AS w
    FROM set_pairs pair
    JOIN orbit_states own ON own.gp_id = pair.gp_id AND own.at_gp_id = pair.gp_id
    JOIN orbit_states sim ON sim.gp_id = pair.previous_gp_id AND sim.at_gp_id = pair.gp_id
), axes AS (
    SELECT *, [r[k] - p[k] FOR k IN [1, 2, 3]] AS miss,
        [r[2] * v[3] - r[3] * v[2], r[3] * v[1] - r[1] * v[3], r[1] * v[2] - r[2] * v[1]] AS h,
        [h[2] * r[3] - h[3] * r[2], h[3] * r[1] - h[1] * r[3], h[1] * r[2] - h[2] * r[1]] AS ahead
    FROM both_sides
), projected AS (
    SELECT *, [
        list_sum([miss[k] * axis[k] FOR k IN [1, 2, 3]]) / sqrt(list_sum([x * x FOR x IN axis]))
        FOR axis IN [h, ahead, r]] AS parts
    FROM axes
)
SELECT norad_cat_id, epoch, gp_id, previous_gp_id, deltat, status,
    miss[1] AS errorx, miss[2] AS errory, miss[3] AS errorz,
    parts[1] AS errorcross, parts[2] AS erroralong, parts[3] AS errorradial,
    sqrt(list_sum([x * x FOR x IN miss])) AS overallcovariance,
    sqrt(list_sum([(v[k] - w[k]) ** 2 FOR k IN [1, 2, 3]])) AS overallvelocitycovariance,
    p[1] AS simx, p[2] AS simy, p[3] AS simz, r[1] AS actualx, r[2] AS actualy, r[3] AS actualz
FROM projected
