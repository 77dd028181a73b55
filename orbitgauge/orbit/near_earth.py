"""Formula blocks of the orbit model for periods under 225 minutes.

They start from the elements ``n_kozai, e0, i0, node0, argp0, m0, drag`` and the elapsed minutes ``t``.
``MOVED`` and ``UNMOVED`` end in the mean elements ``a, e, incl, node, argp, m`` and a ``fault`` code.
The later blocks turn those into the position ``_rx, _ry, _rz`` (km), the velocity ``_vx, _vy, _vz``
(km/s) and the final ``_code``. A denominator that the data can make zero gives null, not an error.
"""

from orbitgauge.orbit.constants import (
    DEEP_SPACE_MINUTES,
    EARTH_RADIUS,
    J2,
    J3,
    J4,
    KE,
    TWO_PI,
    Status,
)

# Element sets publish Kozai's mean motion; the theory needs Brouwer's.
BROUWER = dict(
    cos_i0="cos(i0)",
    sin_i0="sin(i0)",
    theta2="cos(i0) * cos(i0)",
    beta2="1 - e0 * e0",
    beta="sqrt(1 - e0 * e0)",
    _a1=f"pow({KE} / n_kozai, 2 / 3)",
    _oblate=f"0.75 * {J2} * (3 * theta2 - 1) / (beta * beta2)",
    _d1="_oblate / (_a1 * _a1)",
    _a2="_a1 * (1 - _d1 * _d1 - _d1 * (1 / 3 + 134 * _d1 * _d1 / 81))",
    n0="n_kozai / (1 + try_divide(_oblate, _a2 * _a2))",
    a0=f"pow({KE} / n0, 2 / 3)",
    deep=f"{TWO_PI} / n0 >= {DEEP_SPACE_MINUTES}",
)

# A power-law atmosphere between a floor and 120 km. Low perigees lower the floor and, like deep
# space, drop the higher drag terms.
ATMOSPHERE = dict(
    _perigee_km=f"(a0 * (1 - e0) - 1) * {EARTH_RADIUS}",
    _floor_km="CASE WHEN _perigee_km < 98 THEN 20 WHEN _perigee_km < 156 THEN _perigee_km - 78 ELSE 78 END",
    full_drag="_perigee_km >= 220 AND NOT deep",
    s=f"_floor_km / {EARTH_RADIUS} + 1",
    xi="try_divide(1, a0 - s)",
    eta="a0 * e0 * xi",
    eta2="eta * eta",
    e_eta="e0 * eta",
    psi2="nullif(abs(1 - eta * eta), 0)",
    rho=f"pow((120 - _floor_km) / {EARTH_RADIUS} * xi, 4)",
    rho_psi="rho / pow(psi2, 3.5)",
)

# Steady turning of the anomaly, the perigee and the node under the Earth's flattening.
GRAVITY_RATES = dict(
    _theta4="theta2 * theta2",
    _p2="1 / ((a0 * beta2) * (a0 * beta2))",
    _k1=f"1.5 * {J2} * _p2 * n0",
    _k2=f"0.5 * _k1 * {J2} * _p2",
    _k4=f"-0.46875 * {J4} * _p2 * _p2 * n0",
    m_rate="n0 + 0.5 * _k1 * beta * (3 * theta2 - 1) + 0.0625 * _k2 * beta * (13 - 78 * theta2 + 137 * _theta4)",
    argp_rate="""-0.5 * _k1 * (1 - 5 * theta2) + 0.0625 * _k2 * (7 - 114 * theta2 + 395 * _theta4)
        + _k4 * (3 - 36 * theta2 + 49 * _theta4)""",
    node_rate_j2="-_k1 * cos_i0",
    node_rate="node_rate_j2 + (0.5 * _k2 * (4 - 19 * theta2) + 2 * _k4 * (3 - 7 * theta2)) * cos_i0",
)

DRAG_COEFFICIENTS = dict(
    c1=f"""drag * (rho_psi * n0 * (a0 * (1 + 1.5 * eta2 + e_eta * (4 + eta2))
        + 0.375 * {J2} * xi / psi2 * (3 * theta2 - 1) * (8 + 3 * eta2 * (8 + eta2))))""",
    c3=f"if(e0 > 1e-4, -2 * rho * xi * {J3 / J2} * n0 * sin_i0 / e0, 0)",
    c4=f"""2 * n0 * rho_psi * a0 * beta2 * (eta * (2 + 0.5 * eta2) + e0 * (0.5 + 2 * eta2)
        - {J2} * xi / (a0 * psi2) * (-3 * (3 * theta2 - 1) * (1 - 2 * e_eta + eta2 * (1.5 - 0.5 * e_eta))
            + 0.75 * (1 - theta2) * (2 * eta2 - e_eta * (1 + eta2)) * cos(2 * argp0)))""",
    c5="2 * rho_psi * a0 * beta2 * (1 + 2.75 * (eta2 + e_eta) + e_eta * eta2)",
)

# Power series in time: how far drag has shrunk the orbit and advanced the object along it.
DRAG_SERIES = dict(
    _t2="t * t",
    _c11="c1 * c1",
    _d2="4 * a0 * xi * (c1 * c1)",
    _d3="(17 * a0 + s) * (_d2 * xi * c1 / 3)",
    _d4="0.5 * (_d2 * xi * c1 / 3) * a0 * xi * (221 * a0 + 31 * s) * c1",
    shrink="1 - c1 * t - if(full_drag, _d2 * _t2 + _d3 * (_t2 * t) + _d4 * (_t2 * t * t), 0)",
    advance="""1.5 * c1 * _t2 + if(full_drag, (_d2 + 2 * _c11) * (_t2 * t) + _t2 * t * t * (
        0.25 * (3 * _d3 + c1 * (12 * _d2 + 10 * _c11))
        + t * (0.2 * (3 * _d4 + 12 * c1 * _d3 + 6 * _d2 * _d2 + 15 * _c11 * (2 * _d2 + _c11)))), 0)""",
)

SECULAR = dict(
    _m="m0 + m_rate * t",
    _now="1 + eta * cos(m0 + m_rate * t)",
    _then="1 + eta * cos(m0)",
    _shift="""if(full_drag AND e0 > 1e-4,
        drag * c3 * cos(argp0) * t - 2 / 3 * rho * drag / e_eta * (_now * _now * _now - _then * _then * _then), 0)""",
    m_secular="_m + _shift",
    argp_secular="argp0 + argp_rate * t - _shift",
    node_secular="node0 + node_rate * t + 3.5 * beta2 * node_rate_j2 * c1 * (t * t)",
    e_loss="drag * c4 * t + if(full_drag, drag * c5 * (sin(_m + _shift) - sin(m0)), 0)",
)

MOVED = dict(
    a="a0 * shrink * shrink",
    e="greatest(e0 - e_loss, 1e-6)",
    incl="i0",
    node=f"node_secular % {TWO_PI}",
    argp=f"argp_secular % {TWO_PI}",
    m=f"((m_secular + n0 * advance + argp_secular + node_secular) % {TWO_PI} - argp - node) % {TWO_PI}",
    fault=f"""CASE WHEN deep THEN {Status.DEEP_SPACE}
        WHEN e0 - e_loss >= 1 OR e0 - e_loss < -0.001 THEN {Status.MEAN_ECCENTRICITY} END""",
)

# At its own epoch a set has not drifted, so none of the drag and gravity rates is needed.
UNMOVED = dict(
    a="a0",
    e="greatest(e0, 1e-6)",
    incl="i0",
    node="node0",
    argp="argp0",
    m=f"((m0 + argp0 + node0) % {TWO_PI} - argp0 - node0) % {TWO_PI}",
    fault=f"CASE WHEN deep THEN {Status.DEEP_SPACE} END",
)

# The eccentricity vector and the mean argument of latitude, with the long-period terms of J3.
LONG_PERIOD = dict(
    sin_i="sin(incl)",
    cos_i="cos(incl)",
    _j3=f"try_divide({J3 / J2} * sin(incl), a * (1 - e * e))",
    ex="e * cos(argp)",
    ey="e * sin(argp) - 0.5 * _j3",
    u_mean=f"(m + argp + node - 0.25 * _j3 * ex * (3 + 5 * cos_i) / greatest(1 + cos_i, 1.5e-12) - node) % {TWO_PI}",
)


def _newton_step(x: str) -> str:
    step = f"try_divide(u_mean - ey * cos({x}) + ex * sin({x}) - {x}, 1 - ex * cos({x}) - ey * sin({x}))"
    return f"{x} + greatest(-0.95, least(0.95, {step}))"


# Kepler's equation by damped Newton steps, unrolled to stay in generated code. The model stops at
# its tenth iterate; steps after convergence change nothing.
KEPLER = dict(
    _x1=_newton_step("u_mean"),
    **{f"_x{step + 1}": _newton_step(f"_x{step}") for step in range(1, 9)},
    sin_x="sin(_x9)",
    cos_x="cos(_x9)",
)

# Radius and argument of latitude on the ellipse, then the short-period terms of J2.
SHORT_PERIOD = dict(
    _e_sin="ex * sin_x - ey * cos_x",
    latus="a * (1 - (ex * ex + ey * ey))",
    _flat="sqrt(1 - (ex * ex + ey * ey))",
    _r="nullif(a * (1 - (ex * cos_x + ey * sin_x)), 0)",
    _sin_u="a / _r * (sin_x - ey - ex * (_e_sin / (1 + _flat)))",
    _cos_u="a / _r * (cos_x - ex + ey * (_e_sin / (1 + _flat)))",
    _sin_2u="2 * _cos_u * _sin_u",
    _cos_2u="1 - 2 * _sin_u * _sin_u",
    _k1=f"try_divide({0.5 * J2}, latus)",
    _k2=f"try_divide({0.5 * J2}, latus * latus)",
    _n="try_divide(1, a * sqrt(a))",
    _cos2="cos_i * cos_i",
    radius="_r * (1 - 1.5 * _k2 * _flat * (3 * _cos2 - 1)) + 0.5 * _k1 * (1 - _cos2) * _cos_2u",
    u_true="atan2(_sin_u, _cos_u) - 0.25 * _k2 * (7 * _cos2 - 1) * _sin_2u",
    node_true="node + 1.5 * _k2 * cos_i * _sin_2u",
    incl_true="incl + 1.5 * _k2 * cos_i * sin_i * _cos_2u",
    climb="sqrt(a) * _e_sin / _r - _n * _k1 * (1 - _cos2) * _sin_2u",
    sweep="sqrt(latus) / _r + _n * _k1 * ((1 - _cos2) * _cos_2u + 1.5 * (3 * _cos2 - 1))",
)

# Unit vectors towards the object (_u) and along its motion (_w) in the TEME frame.
CARTESIAN = dict(
    _sin_u="sin(u_true)",
    _cos_u="cos(u_true)",
    _sin_n="sin(node_true)",
    _cos_n="cos(node_true)",
    _sin_i="sin(incl_true)",
    _cos_i="cos(incl_true)",
    _ux="-_sin_n * _cos_i * _sin_u + _cos_n * _cos_u",
    _uy="_cos_n * _cos_i * _sin_u + _sin_n * _cos_u",
    _uz="_sin_i * _sin_u",
    _wx="-_sin_n * _cos_i * _cos_u - _cos_n * _sin_u",
    _wy="_cos_n * _cos_i * _cos_u - _sin_n * _sin_u",
    _wz="_sin_i * _cos_u",
    **{f"_r{axis}": f"radius * _u{axis} * {EARTH_RADIUS}" for axis in "xyz"},
    **{
        f"_v{axis}": f"(climb * _u{axis} + sweep * _w{axis}) * {EARTH_RADIUS * KE / 60}"
        for axis in "xyz"
    },
    _code=f"""int(CASE WHEN n_kozai IS NULL OR t IS NULL THEN {Status.MALFORMED} WHEN fault IS NOT NULL THEN fault
        WHEN latus < 0 THEN {Status.SEMI_LATUS_RECTUM} WHEN radius >= 1 THEN {Status.OK} ELSE {Status.DECAYED} END)""",
)
