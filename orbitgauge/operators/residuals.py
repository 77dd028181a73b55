"""Score pairs of element sets by the residual between the earlier set's forecast and the later set."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitgauge.functions import lines
from orbitgauge.operators.joins import LookupTable
from orbitgauge.orbit.constants import Status
from orbitgauge.orbit.formulas import with_formulas
from orbitgauge.orbit.propagation import with_deep_space_flag, with_state
from orbitgauge.sources.scratch import materialize

# The residual and its cross-track (along the orbit normal, _h), along-track and radial components.
_RESIDUAL_EXPRESSIONS = dict(
    status=f"if(actualstatus = {Status.OK}, simstatus, actualstatus)",
    errorx="actualx - simx",
    errory="actualy - simy",
    errorz="actualz - simz",
    _vx="actualvx - simvx",
    _vy="actualvy - simvy",
    _vz="actualvz - simvz",
    _hx="actualy * actualvz - actualz * actualvy",
    _hy="actualz * actualvx - actualx * actualvz",
    _hz="actualx * actualvy - actualy * actualvx",
    _r="sqrt(actualx * actualx + actualy * actualy + actualz * actualz)",
    _h="sqrt(_hx * _hx + _hy * _hy + _hz * _hz)",
    errorcross="try_divide(errorx * _hx + errory * _hy + errorz * _hz, _h)",
    erroralong="""try_divide(errorx * (_hy * actualz - _hz * actualy) + errory * (_hz * actualx - _hx * actualz)
        + errorz * (_hx * actualy - _hy * actualx), _h * _r)""",
    errorradial="try_divide(errorx * actualx + errory * actualy + errorz * actualz, _r)",
    overallcovariance="sqrt(errorx * errorx + errory * errory + errorz * errorz)",
    overallvelocitycovariance="sqrt(_vx * _vx + _vy * _vy + _vz * _vz)",
)


def with_forecast(pairs: DataFrame, *, deep_space: bool = False) -> DataFrame:
    """Add the earlier set's state (``sim*``) propagated to the later set's epoch.

    ``elapsed_minutes`` uses the epochs encoded in the TLE lines, since the elements are defined at those epochs.
    """
    elapsed = F.expr("(elements.epoch_micros - previous_elements.epoch_micros) / 60e6")
    with_elapsed = pairs.withColumn("elapsed_minutes", elapsed)
    return with_state(
        with_elapsed,
        "previous_elements",
        "sim",
        "elapsed_minutes",
        deep_space=deep_space,
    )


def score_pairs(pairs: DataFrame, *, deep_space: bool = False) -> DataFrame:
    """Add ``status``, the 14 measures and the forecast and actual velocities to ``history.pair_sets`` output.

    The status comes from the later set if it fails, otherwise from the forecast. Failed pairs are
    retained with null measures, so an invalid set affects only the two pairs that include it.
    """
    with_actual = with_state(pairs, "elements", "actual", deep_space=deep_space)
    scored = with_formulas(
        with_forecast(with_actual, deep_space=deep_space), _RESIDUAL_EXPRESSIONS
    )
    position_columns = [
        f"{prefix}{axis}" for prefix in ("sim", "actual") for axis in "xyz"
    ]
    return scored.withColumns(
        {
            name: F.expr(f"if(status = {Status.OK}, {name}, NULL)")
            for name in position_columns
        }
    )


def score_lines(df: DataFrame, *, deep_space: bool = False) -> DataFrame:
    """Score already paired TLEs, with the later in ``tle_line1/2`` and the earlier in ``tle_line1/2min1``."""
    decoded = {
        "elements": lines.decode(),
        "previous_elements": lines.decode("tle_line1min1", "tle_line2min1"),
    }
    return score_pairs(df.withColumns(decoded), deep_space=deep_space)


def score_deep_space_pairs(pairs: DataFrame) -> DataFrame:
    """Use the full model to score only the well-formed pairs that the near-Earth model does not support."""
    well_formed = pairs.filter("elements IS NOT NULL AND previous_elements IS NOT NULL")
    flagged = with_deep_space_flag(well_formed, "elements", "is_high")
    flagged = with_deep_space_flag(flagged, "previous_elements", "was_high")
    scored = score_pairs(flagged.filter("is_high OR was_high"), deep_space=True)
    return scored.filter(f"is_high OR actualstatus = {Status.OK}").drop(
        "is_high", "was_high"
    )


def drop_failed_objects(residuals: DataFrame) -> DataFrame:
    """Drop all rows for any object that has at least one failed pair."""
    materialized = materialize(residuals)
    failed_objects = LookupTable(
        materialized.filter(f"status != {Status.OK}").select("norad_cat_id").distinct()
    )
    return failed_objects.join(
        materialized, ["norad_cat_id"], "left_anti", spread_by="epoch"
    ).select(residuals.columns)


def status_summary(residuals: DataFrame) -> DataFrame:
    """Count pairs and objects by status, along with the valid pairs that dropping those objects would remove."""
    per_object = residuals.groupBy("norad_cat_id", "status").agg(
        F.count("*").alias("pairs"),
        F.min("epoch").alias("first_epoch"),
        F.max("epoch").alias("last_epoch"),
    )
    good_pairs = F.sum(F.expr(f"if(status = {Status.OK}, pairs, 0)")).over(
        Window.partitionBy("norad_cat_id")
    )
    return (
        per_object.withColumn("good_pairs", good_pairs)
        .groupBy("status")
        .agg(
            F.sum("pairs").alias("pairs"),
            F.count("*").alias("objects"),
            F.sum("good_pairs").alias("good_pairs_of_objects"),
            F.min("first_epoch").alias("first_epoch"),
            F.max("last_epoch").alias("last_epoch"),
        )
    )
