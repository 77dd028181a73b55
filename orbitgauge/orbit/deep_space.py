"""Deep-space formula blocks: lunisolar perturbations and resonance with the Earth's rotation.

These blocks are interleaved with those of ``near_earth`` and only affect rows where ``deep`` is true.
All numbers are the published model's fitted coefficients.
"""

import math

from orbitgauge.orbit.constants import KE, TWO_PI, Status
from orbitgauge.orbit.formulas import Block

EARTH_ROTATION_RATE = 4.37526908801129966e-3
STEP_MINUTES = 720

# Solar and lunar orbital elements at the epoch: argument of perigee (g), inclination (i), ascending
# node relative to the object's (h) and mean anomaly.
THIRD_BODY_ORBITS = dict(
    days_1900="epoch_us / 86400e6 + 25567.5",
    sun_cos_g="0.1945905",
    sun_sin_g="-0.98088458",
    sun_cos_i="0.91744867",
    sun_sin_i="0.39785416",
    sun_cos_h="cos(node0)",
    sun_sin_h="sin(node0)",
    sun_m0=f"(6.2565837 + 0.017201977 * days_1900) % {TWO_PI}",
    _node=f"(4.5236020 - 9.2422029e-4 * days_1900) % {TWO_PI}",
    _perigee="5.8351514 + 0.0019443680 * days_1900",
    moon_cos_i="0.91375164 - 0.03568096 * cos(_node)",
    moon_sin_i="sqrt(1 - moon_cos_i * moon_cos_i)",
    _sin_h="0.089683511 * sin(_node) / moon_sin_i",
    _cos_h="sqrt(1 - _sin_h * _sin_h)",
    _g="""_perigee - _node + atan2(
        sun_sin_i * sin(_node) / moon_sin_i, _cos_h * cos(_node) + sun_cos_i * _sin_h * sin(_node))""",
    moon_cos_g="cos(_g)",
    moon_sin_g="sin(_g)",
    moon_cos_h="_cos_h * sun_cos_h + _sin_h * sun_sin_h",
    moon_sin_h="sun_sin_h * _cos_h - sun_cos_h * _sin_h",
    moon_m0=f"(4.7199672 + 0.22997150 * days_1900 - _perigee) % {TWO_PI}",
)


def _third_body_terms(
    b: str, pull: float, motion: float, eccentricity: float
) -> tuple[Block, ...]:
    """Build the blocks for the secular rates (``<b>_d*``) and periodic terms (``<b>_p*``) due to body ``b``."""
    direction_cosines = {
        "_a7": f"-{b}_cos_g * {b}_sin_h + {b}_sin_g * {b}_cos_i * {b}_cos_h",
        "_a8": f"{b}_sin_g * {b}_sin_i",
        "_a9": f"{b}_sin_g * {b}_sin_h + {b}_cos_g * {b}_cos_i * {b}_cos_h",
        "_a10": f"{b}_cos_g * {b}_sin_i",
        f"{b}_a1": f"{b}_cos_g * {b}_cos_h + {b}_sin_g * {b}_cos_i * {b}_sin_h",
        f"{b}_a2": "cos_i0 * _a7 + sin_i0 * _a8",
        f"{b}_a3": f"-{b}_sin_g * {b}_cos_h + {b}_cos_g * {b}_cos_i * {b}_sin_h",
        f"{b}_a4": "cos_i0 * _a9 + sin_i0 * _a10",
        f"{b}_a5": "-sin_i0 * _a7 + cos_i0 * _a8",
        f"{b}_a6": "-sin_i0 * _a9 + cos_i0 * _a10",
    }
    geometry = {
        "_sin": "sin(argp0)",
        "_cos": "cos(argp0)",
        "_e2": "e0 * e0",
        "_x1": f"{b}_a1 * _cos + {b}_a2 * _sin",
        "_x2": f"{b}_a3 * _cos + {b}_a4 * _sin",
        "_x3": f"-{b}_a1 * _sin + {b}_a2 * _cos",
        "_x4": f"-{b}_a3 * _sin + {b}_a4 * _cos",
        "_y1": f"-6 * {b}_a1 - _e2 * (24 * _x1 * _cos + 6 * _x3 * _sin)",
        "_y2": f"-6 * {b}_a3 - _e2 * (24 * _x2 * _cos + 6 * _x4 * _sin)",
        "_y3": f"6 * {b}_a2 + _e2 * (24 * _x1 * _sin - 6 * _x3 * _cos)",
        "_y4": f"6 * {b}_a4 + _e2 * (24 * _x2 * _sin - 6 * _x4 * _cos)",
        f"{b}_z31": "12 * _x1 * _x1 - 3 * _x3 * _x3",
        f"{b}_z32": "24 * _x1 * _x2 - 6 * _x3 * _x4",
        f"{b}_z33": "12 * _x2 * _x2 - 3 * _x4 * _x4",
        f"{b}_z1": f"6 * ({b}_a1 * {b}_a1 + {b}_a2 * {b}_a2) + (1 + _e2) * {b}_z31",
        f"{b}_z2": f"12 * ({b}_a1 * {b}_a3 + {b}_a2 * {b}_a4) + (1 + _e2) * {b}_z32",
        f"{b}_z3": f"6 * ({b}_a3 * {b}_a3 + {b}_a4 * {b}_a4) + (1 + _e2) * {b}_z33",
        f"{b}_z11": f"{b}_a5 * _y1",
        f"{b}_z12": f"{b}_a6 * _y1 + {b}_a5 * _y2",
        f"{b}_z13": f"{b}_a6 * _y2",
        f"{b}_z21": f"{b}_a5 * _y3",
        f"{b}_z22": f"{b}_a6 * _y3 + {b}_a5 * _y4",
        f"{b}_z23": f"{b}_a6 * _y4",
        f"{b}_s5": "_x1 * _x3 + _x2 * _x4",
        f"{b}_s6": "_x2 * _x3 + _x1 * _x4",
        f"{b}_s7": "_x2 * _x4 - _x1 * _x3",
    }
    perturbations = {
        "_s3": f"if(deep, {pull} / n0, 0)",
        "_s2": "-0.5 * _s3 / beta",
        "_s4": "_s3 * beta",
        "_s1": "-15 * e0 * _s4",
        "_mean": f"{b}_m0 + {motion} * t",
        "_true": f"_mean + 2 * {eccentricity} * sin(_mean)",
        "_sin": "sin(_true)",
        "_f2": "0.5 * sin(_true) * sin(_true) - 0.25",
        "_f3": "-0.5 * sin(_true) * cos(_true)",
        f"{b}_de": f"{motion} * _s1 * {b}_s5",
        f"{b}_di": f"{motion} * _s2 * ({b}_z11 + {b}_z13)",
        f"{b}_dm": f"-{motion} * _s3 * ({b}_z1 + {b}_z3 - 14 - 6 * e0 * e0)",
        f"{b}_dg": f"{motion} * _s4 * ({b}_z31 + {b}_z33 - 6)",
        f"{b}_dh": f"-{motion} * _s2 * ({b}_z21 + {b}_z23)",
        f"{b}_pe": f"2 * _s1 * ({b}_s6 * _f2 + {b}_s7 * _f3)",
        f"{b}_pi": f"2 * _s2 * ({b}_z12 * _f2 + ({b}_z13 - {b}_z11) * _f3)",
        f"{b}_pm": f"-2 * _s3 * ({b}_z2 * _f2 + ({b}_z3 - {b}_z1) * _f3 - (21 + 9 * e0 * e0) * {eccentricity} * _sin)",
        f"{b}_pg": f"2 * _s4 * ({b}_z32 * _f2 + ({b}_z33 - {b}_z31) * _f3 - 9 * {eccentricity} * _sin)",
        f"{b}_ph": f"-2 * _s2 * ({b}_z22 * _f2 + ({b}_z23 - {b}_z21) * _f3)",
    }
    return direction_cosines, geometry, perturbations


LUNISOLAR_TERMS = (
    THIRD_BODY_ORBITS,
    *_third_body_terms(
        "sun", pull=2.9864797e-6, motion=1.19459e-5, eccentricity=0.01675
    ),
    *_third_body_terms(
        "moon", pull=4.7968065e-7, motion=1.5835218e-4, eccentricity=0.05490
    ),
)

# The node is ill-defined for orbits within 3 degrees of the equator, so its drift is set to zero.
THIRD_BODY_DRIFT = dict(
    node_pull=f"if(i0 < 5.2359877e-2 OR i0 > {math.pi} - 5.2359877e-2, 0, (sun_dh + moon_dh) / sin_i0)",
    argp_pull="sun_dg + moon_dg - cos_i0 * node_pull",
    m_pull="sun_dm + moon_dm",
    _centuries="(days_1900 - 36525) / 36525",
    _sidereal_seconds="""67310.54841 + (876600 * 3600 + 8640184.812866) * _centuries
        + (0.093104 - 6.2e-6 * _centuries) * _centuries * _centuries""",
    sidereal0=f"pmod(radians(_sidereal_seconds) / 240, {TWO_PI})",
    daily="n0 > 0.0034906585 AND n0 < 0.0052359877",
    twice_daily="n0 >= 8.26e-3 AND n0 <= 9.24e-3 AND e0 >= 0.5",
    strength="3 * n0 * n0 / (a0 * a0)",
)


def _cubic(c0: float, c1: float, c2: float, c3: float) -> str:
    return f"({c0} + e0 * ({c1} + e0 * ({c2} + e0 * {c3})))"


def _piecewise(condition: str, if_true: tuple, if_false: tuple) -> str:
    return f"if({condition}, {_cubic(*if_true)}, {_cubic(*if_false)})"


# Eccentricity functions of the half-day resonance, as piecewise cubic fits.
ECCENTRICITY_FUNCTIONS = dict(
    g201="-0.306 - (e0 - 0.64) * 0.440",
    g211=_piecewise(
        "e0 <= 0.65", (3.616, -13.247, 16.29, 0), (-72.099, 331.819, -508.738, 266.724)
    ),
    g310=_piecewise(
        "e0 <= 0.65",
        (-19.302, 117.39, -228.419, 156.591),
        (-346.844, 1582.851, -2415.925, 1246.113),
    ),
    g322=_piecewise(
        "e0 <= 0.65",
        (-18.9068, 109.7927, -214.6334, 146.5816),
        (-342.585, 1554.908, -2366.899, 1215.972),
    ),
    g410=_piecewise(
        "e0 <= 0.65",
        (-41.122, 242.694, -471.094, 313.953),
        (-1052.797, 4758.686, -7193.992, 3651.957),
    ),
    g422=_piecewise(
        "e0 <= 0.65",
        (-146.407, 841.88, -1629.014, 1083.435),
        (-3581.69, 16178.11, -24462.77, 12422.52),
    ),
    _g520=_piecewise(
        "e0 > 0.715",
        (-5149.66, 29936.92, -54087.36, 31324.56),
        (1464.74, -4664.75, 3763.64, 0),
    ),
    g520=f"if(e0 <= 0.65, {_cubic(-532.114, 3017.977, -5740.032, 3708.276)}, _g520)",
    g521=_piecewise(
        "e0 < 0.7",
        (-822.71072, 4568.6173, -8491.4146, 5337.524),
        (-51752.104, 218913.95, -309468.16, 146349.42),
    ),
    g532=_piecewise(
        "e0 < 0.7",
        (-853.666, 4690.25, -8624.77, 5341.4),
        (-40023.88, 170470.89, -242699.48, 115605.82),
    ),
    g533=_piecewise(
        "e0 < 0.7",
        (-919.2277, 4988.61, -9064.77, 5542.21),
        (-37995.78, 161616.52, -229838.2, 109377.94),
    ),
)

# Inclination functions of both resonances.
INCLINATION_FUNCTIONS = dict(
    _c="cos_i0",
    _s2="sin_i0 * sin_i0",
    f220="0.75 * (1 + _c) * (1 + _c)",
    f221="1.5 * _s2",
    f311="0.9375 * _s2 * (1 + 3 * _c) - 0.75 * (1 + _c)",
    f321="1.875 * sin_i0 * (1 - 2 * _c - 3 * theta2)",
    f322="-1.875 * sin_i0 * (1 + 2 * _c - 3 * theta2)",
    f330="1.875 * pow(1 + _c, 3)",
    f441="35 * _s2 * f220",
    f442="39.375 * _s2 * _s2",
    f522="9.84375 * sin_i0 * (_s2 * (1 - 2 * _c - 5 * theta2) + 0.33333333 * (-2 + 4 * _c + 6 * theta2))",
    f523="sin_i0 * (4.92187512 * _s2 * (-2 - 4 * _c + 10 * theta2) + 6.56250012 * (1 + 2 * _c - 3 * theta2))",
    f542="29.53125 * sin_i0 * (2 - 8 * _c + theta2 * (-12 + 8 * _c + 10 * theta2))",
    f543="29.53125 * sin_i0 * (-2 - 8 * _c + theta2 * (12 + 8 * _c - 10 * theta2))",
)


def _harmonics(*terms: tuple[str, int, int, float]) -> str:
    """Build a SQL array with one struct per term ``size * sin(of_argp * argp + of_angle * resonant angle - phase)``."""
    structs = (
        f"named_struct('size', strength * {size}, 'of_argp', {of_argp}, 'of_angle', {of_angle}, 'phase', {phase})"
        for size, of_argp, of_angle, phase in terms
    )
    return f"array({', '.join(structs)})"


# Geopotential harmonics that resonate with orbits of one or two revolutions per day.
DAILY_TERMS = dict(
    daily_terms=_harmonics(
        ("2.1460748e-6 / a0 * f311 * (1 + 2 * e0 * e0)", 0, 1, 0.13130908),
        (
            "2 * 1.7891679e-6 * f220 * (1 + e0 * e0 * (-2.5 + 0.8125 * e0 * e0))",
            0,
            2,
            2 * 2.8843198,
        ),
        (
            "3 * 2.2123015e-7 / a0 * f330 * (1 + e0 * e0 * (-6 + 6.60937 * e0 * e0))",
            0,
            3,
            3 * 0.37448087,
        ),
    )
)
TWICE_DAILY_TERMS = dict(
    twice_daily_terms=_harmonics(
        ("1.7891679e-6 * f220 * g201", 2, 1, 5.7686396),
        ("1.7891679e-6 * f221 * g211", 0, 1, 5.7686396),
        ("3.7393792e-7 / a0 * f321 * g310", 1, 1, 0.95240898),
        ("3.7393792e-7 / a0 * f322 * g322", -1, 1, 0.95240898),
        ("2 * 7.3636953e-9 / (a0 * a0) * f441 * g410", 2, 2, 1.8014998),
        ("2 * 7.3636953e-9 / (a0 * a0) * f442 * g422", 0, 2, 1.8014998),
        ("1.1428639e-7 / (a0 * a0 * a0) * f522 * g520", 1, 1, 1.0508330),
        ("1.1428639e-7 / (a0 * a0 * a0) * f523 * g532", -1, 1, 1.0508330),
        ("2 * 2.1765803e-9 / (a0 * a0 * a0) * f542 * g521", 1, 2, 4.4108898),
        ("2 * 2.1765803e-9 / (a0 * a0 * a0) * f543 * g533", -1, 2, 4.4108898),
    )
)

_ARGUMENT = "term.of_argp * (argp0 + argp_rate * so_far.time) + term.of_angle * so_far.angle - term.phase"

# Integrate the resonant angle and mean motion in half-day second-order Taylor steps, plus a final
# partial step. ``push`` accumulates the mean motion's rate and its derivative with respect to the angle.
RESONANCE = dict(
    _angle0=f"if(daily, m0 + node0 + argp0 - sidereal0, m0 + 2 * (node0 - sidereal0)) % {TWO_PI}",
    _slip=f"""m_rate + m_pull - n0 + if(daily,
        argp_rate + argp_pull + node_rate + node_pull - {EARTH_ROTATION_RATE}, 2 * (node_rate + node_pull - {EARTH_ROTATION_RATE}))""",
    _steps=f"""CASE WHEN daily OR twice_daily THEN
        array_append(array_repeat(sign(t) * {STEP_MINUTES}, int(abs(t) / {STEP_MINUTES})), t % {STEP_MINUTES}) END""",
    resonant=f"""aggregate(_steps, named_struct('angle', _angle0, 'n', n0, 'time', 0), (so_far, dt) -> aggregate(
        if(daily, daily_terms, twice_daily_terms),
        named_struct('rate', 0, 'slope', 0),
        (push, term) -> named_struct(
            'rate', push.rate + term.size * sin({_ARGUMENT}),
            'slope', push.slope + term.of_angle * term.size * cos({_ARGUMENT})),
        push -> named_struct(
            'angle', so_far.angle + (so_far.n + _slip) * dt + push.rate * dt * dt / 2,
            'n', so_far.n + push.rate * dt + push.slope * (so_far.n + _slip) * dt * dt / 2,
            'time', so_far.time + dt)))""",
)

PROPAGATED_ELEMENTS = dict(
    _n="coalesce(resonant.n, n0)",
    _e="e0 + (sun_de + moon_de) * t - e_loss",
    _node="node_secular + node_pull * t",
    _argp="argp_secular + argp_pull * t",
    _sidereal=f"(sidereal0 + {EARTH_ROTATION_RATE} * t) % {TWO_PI}",
    _m="""CASE WHEN daily THEN resonant.angle - _node - _argp + _sidereal
        WHEN twice_daily THEN resonant.angle - 2 * _node + 2 * _sidereal ELSE m_secular + m_pull * t END""",
    a=f"pow(try_divide({KE}, _n), 2 / 3) * shrink * shrink",
    e_mean="greatest(_e, 1e-6)",
    incl_mean="i0 + (sun_di + moon_di) * t",
    node_mean=f"_node % {TWO_PI}",
    argp_mean=f"_argp % {TWO_PI}",
    m_mean=f"(_m + n0 * advance + _argp + _node) % {TWO_PI} - argp_mean - node_mean",
    mean_fault=f"""CASE WHEN _n <= 0 THEN {Status.MEAN_MOTION}
        WHEN _e >= 1 OR _e < -0.001 THEN {Status.MEAN_ECCENTRICITY} END""",
)

EPOCH_ELEMENTS = dict(
    a="a0",
    e_mean="greatest(e0, 1e-6)",
    incl_mean="i0",
    node_mean=f"node0 % {TWO_PI}",
    argp_mean="argp0",
    m_mean="m0",
    mean_fault="double(NULL)",
)

# Apply the periodic perturbations. Below 0.2 rad of inclination, use Lyddane's variables to avoid
# dividing by its sine, and unwrap the node so that it stays closest to its previous value.
PERIODICS = dict(
    _pi="sun_pi + moon_pi",
    _pg="sun_pg + moon_pg",
    _ph="sun_ph + moon_ph",
    _incl="incl_mean + _pi",
    _sin="sin(_incl)",
    _cos="cos(_incl)",
    _lyddane="""atan2((_sin + _pi * _cos) * sin(node_mean) + _ph * cos(node_mean),
        (_sin + _pi * _cos) * cos(node_mean) - _ph * sin(node_mean))""",
    _swung=f"""CASE WHEN NOT deep THEN node_mean
        WHEN _incl >= 0.2 THEN node_mean + try_divide(_ph, _sin)
        WHEN abs(node_mean - _lyddane) > {math.pi} THEN _lyddane + sign(node_mean - _lyddane) * {TWO_PI}
        ELSE _lyddane END""",
    _flip=f"if(_incl < 0, {math.pi}, 0)",
    e="e_mean + sun_pe + moon_pe",
    incl="abs(_incl)",
    node="_swung + _flip",
    argp="argp_mean + _pg - _cos * (_swung - node_mean) - if(_incl >= 0.2, 0, _pi * node_mean * _sin) - _flip",
    m="m_mean + sun_pm + moon_pm",
    fault=f"coalesce(mean_fault, CASE WHEN e < 0 OR e > 1 THEN {Status.PERTURBED_ECCENTRICITY} END)",
)
