-- The near-Earth orbit model, in the notation of its publication: the state that the set gp_id
-- predicts for the epoch of the set at_gp_id, which is the set itself or its successor.
-- uses: parse_tle_table, set_pairs
WITH wanted AS (
    SELECT gp_id, gp_id AS at_gp_id FROM parse_tle_table
    UNION ALL SELECT previous_gp_id, gp_id FROM set_pairs
), elements AS (
    SELECT wanted.*, (epoch_us(target.line_epoch) - epoch_us(own.line_epoch)) / 6e7 AS t,
        own.mean_motion / (1440 / (2 * pi())) AS no_kozai, own.eccentricity AS ecco, own.bstar,
        radians(own.inclination) AS inclo, radians(own.ra_of_asc_node) AS nodeo,
        radians(own.arg_of_pericenter) AS argpo, radians(own.mean_anomaly) AS mo,
        6378.135e0 AS re, 60 / sqrt(re * re * re / 398600.8e0) AS xke,
        0.001082616e0 AS j2, -0.00000253881e0 / j2 AS j3oj2, -0.00000165597e0 AS j4
    FROM wanted
    JOIN parse_tle_table own ON own.gp_id = wanted.gp_id
    JOIN parse_tle_table target ON target.gp_id = wanted.at_gp_id
), kozai AS (
    SELECT *, cos(inclo) AS cosio, sin(inclo) AS sinio, cosio * cosio AS cosio2, 3 * cosio2 - 1 AS con41,
        1 - ecco * ecco AS omeosq, pow(xke / no_kozai, 2 / 3) AS ak,
        0.75 * j2 * con41 / (sqrt(omeosq) * omeosq) AS d1, d1 / (ak * ak) AS del
    FROM elements
), brouwer AS (
    SELECT *, no_kozai / (1 + d1 / pow(ak * (1 - del * del - del * (1 / 3 + 134 * del * del / 81)), 2)) AS n,
        pow(xke / n, 2 / 3) AS ao, (ao * (1 - ecco) - 1) * re AS perigee
    FROM kozai
), density AS (
    SELECT *, if(perigee < 156, if(perigee < 98, 20, perigee - 78), 78) AS s_km, s_km / re + 1 AS sfour,
        1 / (ao - sfour) AS tsi, ao * ecco * tsi AS eta, 1 / pow(ao * omeosq, 2) AS pinvsq
    FROM brouwer
), factors AS (
    SELECT *, eta * eta AS etasq, ecco * eta AS eeta, abs(1 - etasq) AS psisq,
        pow((120 - s_km) / re, 4) * pow(tsi, 4) AS coef, coef / pow(psisq, 3.5) AS coef1,
        1.5 * j2 * pinvsq * n AS g1, 0.5 * g1 * j2 * pinvsq AS g2, -0.46875 * j4 * pinvsq * pinvsq * n AS g3
    FROM density
), rates AS (
    SELECT *,
        bstar * coef1 * n * (ao * (1 + 1.5 * etasq + eeta * (4 + etasq))
            + 0.375 * j2 * tsi / psisq * con41 * (8 + 3 * etasq * (8 + etasq))) AS cc1,
        if(ecco > 1e-4, -2 * coef * tsi * j3oj2 * n * sinio / ecco, 0) AS cc3,
        2 * n * coef1 * ao * omeosq * (eta * (2 + 0.5 * etasq) + ecco * (0.5 + 2 * etasq) - j2 * tsi / (ao * psisq) * (
            -3 * con41 * (1 - 2 * eeta + etasq * (1.5 - 0.5 * eeta))
            + 0.75 * (1 - cosio2) * (2 * etasq - eeta * (1 + etasq)) * cos(2 * argpo))) AS cc4,
        2 * coef1 * ao * omeosq * (1 + 2.75 * (etasq + eeta) + eeta * etasq) AS cc5,
        if(ecco > 1e-4, -2 / 3 * coef * bstar / eeta, 0) AS xmcof,
        mo + t * (n + 0.5 * g1 * sqrt(omeosq) * con41
            + 0.0625 * g2 * sqrt(omeosq) * (13 - 78 * cosio2 + 137 * cosio2 * cosio2)) AS xmdf,
        argpo + t * (-0.5 * g1 * (1 - 5 * cosio2) + 0.0625 * g2 * (7 - 114 * cosio2 + 395 * cosio2 * cosio2)
            + g3 * (3 - 36 * cosio2 + 49 * cosio2 * cosio2)) AS argpdf,
        nodeo + t * (-g1 + 0.5 * g2 * (4 - 19 * cosio2) + 2 * g3 * (3 - 7 * cosio2)) * cosio AS nodedf
    FROM factors
), series AS (
    SELECT *, (perigee >= 220)::INT AS high, 4 * ao * tsi * cc1 * cc1 AS d2,
        (17 * ao + sfour) * d2 * tsi * cc1 / 3 AS d3,
        0.5 * d2 * tsi * cc1 / 3 * ao * tsi * (221 * ao + 31 * sfour) * cc1 AS d4,
        high * (bstar * cc3 * cos(argpo) * t
            + xmcof * (pow(1 + eta * cos(xmdf), 3) - pow(1 + eta * cos(mo), 3))) AS shift
    FROM rates
), secular AS (
    SELECT *, argpdf - shift AS argpm, nodedf - 3.5 * omeosq * g1 * cosio * cc1 * t * t AS nodem,
        ao * pow(1 - cc1 * t - high * (d2 * t ** 2 + d3 * t ** 3 + d4 * t ** 4), 2) AS am,
        ecco - bstar * cc4 * t - high * bstar * cc5 * (sin(xmdf + shift) - sin(mo)) AS em,
        xmdf + shift + n * (1.5 * cc1 * t ** 2 + high * ((d2 + 2 * cc1 * cc1) * t ** 3
            + 0.25 * (3 * d3 + cc1 * (12 * d2 + 10 * cc1 * cc1)) * t ** 4
            + 0.2 * (3 * d4 + 12 * cc1 * d3 + 6 * d2 * d2 + 15 * cc1 * cc1 * (2 * d2 + cc1 * cc1)) * t ** 5)) AS mm
    FROM series
), long_period AS (
    SELECT *, greatest(em, 1e-6) AS ep, ep * cos(argpm) AS axnl,
        ep * sin(argpm) - 0.5 * j3oj2 * sinio / (am * (1 - ep * ep)) AS aynl,
        (mm + argpm + nodem) % (2 * pi()) - nodem % (2 * pi())
            - 0.25 * j3oj2 * sinio * (3 + 5 * cosio) / greatest(1 + cosio, 1.5e-12) * axnl / (am * (1 - ep * ep)) AS u
    FROM secular
), kepler AS (
    SELECT *, list_reduce(repeat([u], 10), lambda x, unused: x + least(0.95, greatest(-0.95,
        (u - aynl * cos(x) + axnl * sin(x) - x) / (1 - cos(x) * axnl - sin(x) * aynl)))) AS eo1
    FROM long_period
), ellipse AS (
    SELECT *, axnl * sin(eo1) - aynl * cos(eo1) AS esine, am * (1 - axnl * cos(eo1) - aynl * sin(eo1)) AS rl,
        am * (1 - axnl * axnl - aynl * aynl) AS pl, sqrt(abs(pl) / am) AS betal,
        atan2(am / rl * (sin(eo1) - aynl - axnl * esine / (1 + betal)),
            am / rl * (cos(eo1) - axnl + aynl * esine / (1 + betal))) AS su
    FROM kepler
), short_period AS (
    SELECT *, 0.5 * j2 / pl AS k1, k1 / pl AS k2,
        rl * (1 - 1.5 * k2 * betal * con41) + 0.5 * k1 * (1 - cosio2) * cos(2 * su) AS mrt,
        su - 0.25 * k2 * (7 * cosio2 - 1) * sin(2 * su) AS uk,
        nodem + 1.5 * k2 * cosio * sin(2 * su) AS xnode,
        inclo + 1.5 * k2 * cosio * sinio * cos(2 * su) AS xinc,
        sqrt(am) * esine / rl - k1 * (1 - cosio2) * sin(2 * su) / pow(am, 1.5) AS mvt,
        sqrt(abs(pl)) / rl + k1 * ((1 - cosio2) * cos(2 * su) + 1.5 * con41) / pow(am, 1.5) AS rvdot
    FROM ellipse
), oriented AS (
    SELECT *, [-sin(xnode) * cos(xinc), cos(xnode) * cos(xinc), sin(xinc)] AS xm, [cos(xnode), sin(xnode), 0] AS xn,
        CASE WHEN t IS NULL THEN -1 WHEN 2 * pi() / n >= 225 THEN -2 WHEN em >= 1 OR em < -0.001 THEN 1
            WHEN pl < 0 THEN 4 WHEN mrt < 1 THEN 6 ELSE 0 END AS status
    FROM short_period
)
SELECT gp_id, at_gp_id, t, status,
    CASE WHEN status = 0 THEN [mrt * re * (xm[k] * sin(uk) + xn[k] * cos(uk)) FOR k IN [1, 2, 3]] END AS r,
    CASE WHEN status = 0 THEN [
        re * xke / 60 * (mvt * (xm[k] * sin(uk) + xn[k] * cos(uk)) + rvdot * (xm[k] * cos(uk) - xn[k] * sin(uk)))
        FOR k IN [1, 2, 3]] END AS v
FROM oriented
