"""Evaluate the orbit model on a column of decoded element sets."""

from pyspark.sql import DataFrame

from orbitgauge.orbit import deep_space as far
from orbitgauge.orbit import near_earth as near
from orbitgauge.orbit.constants import TWO_PI, Status
from orbitgauge.orbit.formulas import with_formulas


def with_state(
    df: DataFrame,
    elements_col: str,
    prefix: str,
    minutes_col: str | None = None,
    *,
    deep_space: bool = False,
) -> DataFrame:
    """Add the position and velocity that each row's element set predicts, in the TEME frame.

    The new columns are ``<prefix>x/y/z`` (km), ``<prefix>vx/vy/vz`` (km/s) and ``<prefix>status``.
    The first six are null unless the status is ``Status.OK``.

    Args:
        elements_col: Name of a struct column produced by ``functions.lines.decode``.
        minutes_col: Name of a column of minutes since the epoch. If omitted, compute the state at the epoch.
        deep_space: Use the full model. Otherwise deep-space orbits get ``Status.DEEP_SPACE``, which
            avoids the cost of evaluating the lunar, solar and resonance terms for every row.
    """
    init = _model_inputs(elements_col, minutes_col) | near.BROUWER
    if minutes_col is None and deep_space:
        blocks = [
            init,
            *far.LUNISOLAR_TERMS,
            far.EPOCH_ELEMENTS | far.PERIODICS | near.LONG_PERIOD,
        ]
    elif minutes_col is None:
        blocks = [init | near.UNMOVED | near.LONG_PERIOD]
    else:
        blocks = [
            init | near.ATMOSPHERE,
            near.GRAVITY_RATES | near.DRAG_COEFFICIENTS,
            near.DRAG_SERIES | near.SECULAR,
        ]
        if deep_space:
            blocks += [
                *far.LUNISOLAR_TERMS,
                far.THIRD_BODY_DRIFT | far.INCLINATION_FUNCTIONS,
                far.ECCENTRICITY_FUNCTIONS | far.DAILY_TERMS,
                far.TWICE_DAILY_TERMS,
                far.RESONANCE | far.PROPAGATED_ELEMENTS,
                far.PERIODICS | near.LONG_PERIOD,
            ]
        else:
            blocks.append(near.MOVED | near.LONG_PERIOD)

    outputs = {
        f"{prefix}{axis}": f"if(_code = {Status.OK}, _r{axis}, NULL)" for axis in "xyz"
    }
    outputs |= {
        f"{prefix}v{axis}": f"if(_code = {Status.OK}, _v{axis}, NULL)" for axis in "xyz"
    }
    outputs[f"{prefix}status"] = "_code"
    return with_formulas(
        df, *blocks, near.KEPLER, near.SHORT_PERIOD, near.CARTESIAN | outputs
    )


def with_deep_space_flag(
    df: DataFrame, elements_col: str, output_col: str
) -> DataFrame:
    """Add a boolean column flagging element sets that need the deep-space model; null for malformed sets."""
    return with_formulas(
        df, _model_inputs(elements_col, None) | near.BROUWER, {output_col: "deep"}
    )


def _model_inputs(elements_col: str, minutes_col: str | None) -> dict[str, str]:
    return dict(
        n_kozai=f"{elements_col}.mean_motion / {1440 / TWO_PI}",
        e0=f"{elements_col}.eccentricity",
        i0=f"radians({elements_col}.inclination)",
        node0=f"radians({elements_col}.ra_of_asc_node)",
        argp0=f"radians({elements_col}.arg_of_pericenter)",
        m0=f"radians({elements_col}.mean_anomaly)",
        drag=f"{elements_col}.bstar",
        epoch_us=f"{elements_col}.epoch_micros",
        t=minutes_col or "0",
    )
