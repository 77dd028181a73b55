"""Jobs that process the full element set archive across all launches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orbitgauge.functions import lines
from orbitgauge.functions.physical import orbital_radius
from orbitgauge.operators import accuracy, history, horizons, residuals
from orbitgauge.operators.clipping import sigma_clipped_stats
from orbitgauge.operators.components import find_identity_groups
from orbitgauge.operators.history import EPOCH_KEY
from orbitgauge.operators.joins import LookupTable
from orbitgauge.operators.ordering import GroupSelection
from orbitgauge.operators.revisions import PAIR_COLUMNS
from orbitgauge.operators.studies import OUTAGE_SECONDS, OUTLIER_KM
from orbitgauge.orbit.propagation import with_state
from orbitgauge.schemas import RETAINED_COLUMNS, SCORE_COLUMNS
from orbitgauge.sources.store import Store, Table
from orbitgauge.sources.tables import read_table

QUARANTINED_SETS = Table("quarantined_sets")


def dedup_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate element sets by object and epoch, keeping the lowest ID, and drop the message columns."""
    return history.deduplicate_by_epoch(
        _sets(spark, data_dir).select("gp_id", *RETAINED_COLUMNS)
    ).drop("gp_id")


def epoch_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TLE lines of each element set and its predecessor, with the seconds between their epochs."""
    return _pairs(spark, data_dir).select(
        *EPOCH_KEY,
        "previous_epoch",
        "tle_line1",
        "tle_line2",
        "tle_line1min1",
        "tle_line2min1",
        "deltat",
    )


def parse_tle_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each element set's TLE lines into typed orbital elements."""
    return history.decode_sets(_sets(spark, data_dir))


def tle_line_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine and return element sets with missing or malformed lines, bad checksums or mismatched epochs."""
    invalid_df = history.find_line_problems(_sets(spark, data_dir))
    return (
        Store(spark, out_dir)
        .publish(QUARANTINED_SETS, invalid_df)
        .drop("tle_line1", "tle_line2")
    )


def state_at_epoch(
    spark: SparkSession, data_dir: str, *, deep_space: bool = False
) -> DataFrame:
    """Compute the position, velocity and orbital radius of each element set at its own epoch."""
    decoded_df = history.deduplicate_sets(_sets(spark, data_dir)).withColumn(
        "elements", lines.decode()
    )
    return (
        with_state(decoded_df, "elements", "actual", deep_space=deep_space)
        .selectExpr(
            "gp_id",
            *EPOCH_KEY,
            "actualstatus AS status",
            "actualx",
            "actualy",
            "actualz",
            "actualvx AS vx",
            "actualvy AS vy",
            "actualvz AS vz",
        )
        .withColumn("alt", orbital_radius())
    )


def propagate_to_next_epoch(
    spark: SparkSession, data_dir: str, *, deep_space: bool = False
) -> DataFrame:
    """Propagate each element set to the epoch of the object's next set."""
    return residuals.with_forecast(
        _pairs(spark, data_dir), deep_space=deep_space
    ).selectExpr(
        *EPOCH_KEY,
        "elapsed_minutes",
        "simstatus AS status",
        "simx",
        "simy",
        "simz",
        "simvx",
        "simvy",
        "simvz",
    )


def tle_residuals(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    deep_space: bool = False
) -> DataFrame:
    """Compute each set's forecast residuals against the next set. ``strict`` drops objects with any failed pair."""
    scored_df = residuals.score_pairs(
        _pairs(spark, data_dir), deep_space=deep_space
    ).select(*PAIR_COLUMNS)
    return residuals.drop_failed_objects(scored_df) if strict else scored_df


def complete_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``tle_residuals`` with the deep-space model enabled, so that one table covers every orbit."""
    return tle_residuals(spark, data_dir, deep_space=True)


def deep_space_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residuals for only the pairs that ``tle_residuals`` marks as deep space."""
    sets_df = _sets(spark, data_dir).select(*history.SET_COLUMNS)
    candidates = LookupTable(
        sets_df.filter(lines.may_be_high_orbit()).select("norad_cat_id").distinct()
    )
    scored_df = residuals.score_deep_space_pairs(
        history.pair_sets(sets_df, wanted=GroupSelection(candidates))
    )
    return scored_df.select(*EPOCH_KEY, *SCORE_COLUMNS)


def forecast_horizons(
    spark: SparkSession, data_dir: str, *, days: Sequence[int] = (1, 3, 7)
) -> DataFrame:
    """Compute forecast error at each horizon in ``days``, to compare satellites regardless of observation frequency."""
    scored_df = residuals.score_pairs(
        horizons.build_horizon_pairs(_sets(spark, data_dir), days)
    )
    return scored_df.select(
        *EPOCH_KEY,
        "horizon_days",
        "gp_id",
        "source_gp_id",
        "deltat",
        "status",
        "errorcross",
        "erroralong",
        "errorradial",
        "overallcovariance",
        "overallvelocitycovariance",
    )


def outlier_causes(
    spark: SparkSession,
    data_dir: str,
    *,
    max_error: float = OUTLIER_KM,
    max_gap: float = OUTAGE_SECONDS
) -> DataFrame:
    """Classify each large residual as an isolated bad element set, a long gap or a persistent orbit change."""
    return horizons.classify_outliers(_sets(spark, data_dir), max_error, max_gap)


def propagation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs and objects by failure cause, along with the valid pairs that strict mode would drop."""
    return residuals.status_summary(_score_archive_pairs(spark, data_dir))


def tracking_spells(
    spark: SparkSession, data_dir: str, *, outage_seconds: int = OUTAGE_SECONDS
) -> DataFrame:
    """Return each object's continuous tracking sessions and the outages between them."""
    return history.sessionize_tracking(_sets(spark, data_dir), outage_seconds)


def mixed_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of tracking numbers linked by shared designators, directly or transitively."""
    return find_identity_groups(_sets(spark, data_dir))


def monthly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tracking accuracy by month and radar cross-section size class."""
    return accuracy.compute_monthly_accuracy(_score_archive_pairs(spark, data_dir))


def approx_error_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (25, 50, 75, 90, 95, 99)
) -> DataFrame:
    """Compute approximate error percentiles by object type, for choosing outlier thresholds."""
    return accuracy.approximate_error_percentiles(
        _score_archive_pairs(spark, data_dir), percents
    )


def approx_tracked_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of objects and observations per month, per year and overall."""
    return accuracy.approximate_coverage(_sets(spark, data_dir))


def clipped_error_stats(
    spark: SparkSession, data_dir: str, *, deviations: float = 3
) -> DataFrame:
    """Compute along-track error bias and dispersion, sigma-clipping outliers separately for each object."""
    return sigma_clipped_stats(
        _score_archive_pairs(spark, data_dir), "norad_cat_id", "erroralong", deviations
    )


def _sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "element_sets")


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.pair_sets(
        _sets(spark, data_dir).select(*history.SET_COLUMNS, "object_type", "rcs_size")
    )


def _score_archive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return residuals.score_pairs(_pairs(spark, data_dir))
