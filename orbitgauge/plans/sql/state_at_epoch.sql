-- uses: orbit_states
SELECT gp_id, norad_cat_id, epoch, status, r[1] AS actualx, r[2] AS actualy, r[3] AS actualz,
    v[1] AS vx, v[2] AS vy, v[3] AS vz, sqrt(r[1] ** 2 + r[2] ** 2 + r[3] ** 2) AS alt
FROM clean_sets JOIN orbit_states USING (gp_id)
WHERE at_gp_id = gp_id
