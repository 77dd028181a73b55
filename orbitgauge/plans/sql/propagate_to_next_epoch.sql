-- uses: orbit_states
SELECT norad_cat_id, epoch, t AS elapsed_minutes, status, r[1] AS simx, r[2] AS simy, r[3] AS simz,
    v[1] AS simvx, v[2] AS simvy, v[3] AS simvz
FROM set_pairs pair JOIN orbit_states sim ON sim.gp_id = pair.previous_gp_id AND sim.at_gp_id = pair.gp_id
