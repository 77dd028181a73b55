"""Summaries of tracking accuracy by satellite, launch, update interval and month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitgauge.functions.bands import SizeBands
from orbitgauge.functions.times import seconds_between
from orbitgauge.operators.quantiles import exact_quantiles
from orbitgauge.operators.size_classes import directional_errors
from orbitgauge.operators.studies import OUTLIER_KM
from orbitgauge.orbit.constants import Status
from orbitgauge.sources.scratch import materialize

SECONDS_PER_DAY = 86_400

# Lower bounds of the B* drag term for the middle and high drag classes, in inverse Earth radii.
MIDDLE_DRAG, HIGH_DRAG = 0.0001, 0.001

# Quantile sketches have a relative rank error of at most 1 / RANK_ACCURACY. HyperLogLog sketches have
# 2^SKETCH_BITS registers and a standard error of 0.6%.
RANK_ACCURACY = 10_000
SKETCH_BITS = 15


def cadence_vs_worst_error(df: DataFrame, bands: SizeBands = SizeBands()) -> DataFrame:
    """Compute the mean update interval and maximum error per satellite in the smallest cross-section class."""
    return (
        df.filter(bands.row_area[0].holds("xsectavg") & F.col("name").isNotNull())
        .groupBy("name")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("deltat").alias("mean_deltat"),
            F.max("overallcovariance").alias("max_error"),
        )
    )


def compute_error_growth(df: DataFrame) -> DataFrame:
    """Aggregate errors by drag class (low, middle, high) and whole hours since the previous element set."""
    drag = F.col("bstar")
    drag_class = (
        F.when(drag < MIDDLE_DRAG, "low")
        .when(drag < HIGH_DRAG, "middle")
        .otherwise("high")
    )
    gap_hours = F.floor(F.col("deltat") / 3600).cast("int")
    return df.groupBy(drag_class.alias("drag_class"), gap_hours.alias("gap_hours")).agg(
        F.count("*").alias("n_rows"),
        F.avg("overallcovariance").alias("mean_error"),
        *directional_errors(),
    )


def find_worst_tracked(df: DataFrame, top_n: int) -> DataFrame:
    """Return each launch's ``top_n`` objects by highest mean error, with the launch's mean over all its rows."""
    object_stats = materialize(
        df.groupBy("launch_id", "norad_cat_id").agg(
            F.count("*").alias("n_rows"), F.avg("overallcovariance").alias("mean_error")
        )
    )
    launch_stats = object_stats.groupBy("launch_id").agg(
        F.expr("sum(mean_error * n_rows) / sum(n_rows) AS launch_mean_error")
    )
    rank_window = Window.partitionBy("launch_id").orderBy(
        F.desc("mean_error"), "norad_cat_id"
    )
    return (
        object_stats.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(launch_stats, "launch_id")
        .select(
            "launch_id",
            "place",
            "norad_cat_id",
            "n_rows",
            "mean_error",
            "launch_mean_error",
        )
    )


def compute_decay_rates(df: DataFrame) -> DataFrame:
    """Compute the least-squares slope of orbital radius over time for each object tracked for at least a day."""
    # Measure days from a recent date, so that a double retains microsecond precision.
    days = (
        seconds_between("TIMESTAMP_NTZ '2020-01-01 00:00:00'", "epoch")
        / SECONDS_PER_DAY
    )
    return (
        df.groupBy("norad_cat_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.regr_slope("alt", days).alias("km_per_day"),
            *(
                F.avg(name).alias(f"mean_{name}")
                for name in ("alt", "bstar", "xsectavg")
            ),
            seconds_between("min(epoch)", "max(epoch)").alias("followed"),
        )
        .filter(F.col("followed") >= SECONDS_PER_DAY)
        .drop("followed")
    )


def compute_monthly_accuracy(
    residuals: DataFrame, outlier_km: float = OUTLIER_KM
) -> DataFrame:
    """Count pairs, failures and outliers by month and radar size class, with the inliers' mean and median error."""
    group_keys = ["month_start", "size_class"]
    pairs = materialize(
        residuals.selectExpr(
            "trunc(date(epoch), 'month') AS month_start",
            "coalesce(rcs_size, 'UNKNOWN') AS size_class",
            "norad_cat_id",
            f"status != {Status.OK} AS failed",
            f"overallcovariance >= {outlier_km} AS outlier",
            f"CASE WHEN overallcovariance < {outlier_km} THEN overallcovariance END AS error",
        )
    )
    medians = exact_quantiles(pairs, group_keys, "error", [0.5]).selectExpr(
        *group_keys, "quantiles[0] AS median_error"
    )
    return (
        pairs.groupBy(*group_keys)
        .agg(
            F.count("*").alias("pairs"),
            F.count_distinct("norad_cat_id").alias("objects"),
            F.count_if("failed").alias("failed_pairs"),
            F.count_if("outlier").alias("outlier_pairs"),
            F.avg("error").alias("mean_error"),
        )
        .join(medians, group_keys, "left")
    )


def approximate_error_percentiles(
    residuals: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate error percentiles by object type, using sketches whose size does not grow with the row count."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        residuals.filter(f"status = {Status.OK}")
        .groupBy(F.coalesce("object_type", F.lit("UNKNOWN")).alias("object_type"))
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx("overallcovariance", fractions, RANK_ACCURACY).alias(
                "estimate"
            ),
        )
        .select(
            "object_type",
            "n_rows",
            F.inline(F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "estimate")),
        )
        .select("object_type", "pct", "n_rows", "estimate")
    )


def approximate_coverage(element_sets: DataFrame) -> DataFrame:
    """Estimate distinct objects and observations per month, per year and overall by merging monthly HLL sketches."""
    monthly_sketches = element_sets.groupBy(
        F.expr("trunc(date(epoch), 'month') AS month")
    ).agg(
        F.count("*").alias("deliveries"),
        F.hll_sketch_agg("norad_cat_id", SKETCH_BITS).alias("objects"),
        F.hll_sketch_agg(F.xxhash64("norad_cat_id", "epoch"), SKETCH_BITS).alias(
            "observations"
        ),
    )
    time_spans = F.expr(
        "array(format_string('%04d-%02d', year(month), month(month)), string(year(month)), 'all')"
    )
    return (
        monthly_sketches.withColumn("time_span", F.explode(time_spans))
        .groupBy("time_span")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in ("objects", "observations")
            ),
        )
    )
