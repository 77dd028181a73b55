"""Jobs for the main study, which relates mass, volume and cross section to tracking accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitgauge.functions.bands import SizeBands
from orbitgauge.operators import accuracy, charts, profiles, size_classes
from orbitgauge.operators.history import EPOCH_KEY
from orbitgauge.operators.studies import SizeStudy
from orbitgauge.plans.study_runs import (
    RELATION_POINTS,
    STUDY_ROWS,
    read_launch_rows,
    read_object_rows,
    study_table,
    run_study,
    store_study,
    study_rows,
)
from orbitgauge.sources.scratch import materialize
from orbitgauge.sources.store import Store, Table
from orbitgauge.sources.tables import read_table

RADIUS_SERIES = Table("radius_series", shard_by="norad_cat_id", sort_by=EPOCH_KEY)
PANEL_POINTS = Table(
    "banded_relation_points", partition_by=("band_set", "x_name", "y_name")
)


def size_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    study: SizeStudy = SizeStudy(),
    bands: SizeBands = SizeBands(),
    **scope,
) -> DataFrame:
    """Write the study rows, filter counts, class tables, time series and chart points, and return the rows."""
    reports = {
        Table("mass_classes"): lambda df: size_classes.mass_classes(df, bands),
        Table("volume_classes"): lambda df: size_classes.volume_classes(df, bands),
        Table("area_classes"): lambda df: size_classes.area_classes(df, bands),
        Table("cohort_objects"): lambda df: size_classes.cohort_classes(df, bands),
        Table("cadence_vs_worst_error"): lambda df: accuracy.cadence_vs_worst_error(
            df, bands
        ),
        RADIUS_SERIES: lambda df: charts.radius_series(df, bands),
        PANEL_POINTS: lambda df: charts.build_panel_points(df, bands),
        RELATION_POINTS: lambda df: charts.build_study_points(df, study),
    }
    return run_study(spark, data_dir, out_dir, study, reports, scope)


def lookup_object(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    norad_cat_id: int | None = None,
    launch_id: str | None = None,
    **scope,
) -> DataFrame:
    """Read the update gaps, errors and orbital radius of one satellite or launch from the stored study.

    The study rows are written first if they are missing from ``out_dir``. If neither an object nor
    a launch is given, defaults to the most frequently tracked object.
    """
    store = Store(spark, out_dir)
    study_name = SizeStudy.name
    if not store.has(study_table(STUDY_ROWS, study_name)):
        store_study(store, study_name, materialize(_rows(spark, data_dir, scope)), {})
    df = (
        read_object_rows(store, study_name, norad_cat_id)
        if launch_id is None
        else read_launch_rows(store, study_name, launch_id)
    )
    return df.select(
        "launch_id", *EPOCH_KEY, "name", "deltat", "overallcovariance", "alt"
    )


def mass_classes(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Count satellites and element sets per mass class, from pico to mini."""
    return size_classes.mass_classes(_rows(spark, data_dir, scope))


def volume_classes(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Count satellites in eleven volume classes, rolled up into three groups."""
    return size_classes.volume_classes(_rows(spark, data_dir, scope))


def area_classes(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Count satellites in three cross-section classes and in three subclasses of the smallest class."""
    return size_classes.area_classes(_rows(spark, data_dir, scope))


def subarea_points(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Return the smallest satellites' rows in three overlapping cross-section subclasses, with subclass sizes."""
    return size_classes.subarea_rows(_rows(spark, data_dir, scope))


def cohort_objects(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Summarise satellites, element sets and update cadence by NORAD ID range, a proxy for age."""
    return size_classes.cohort_classes(_rows(spark, data_dir, scope))


def band_membership(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Summarise the study by the user-defined bands in the ``band_ranges`` table."""
    band_ranges = read_table(spark, data_dir, "band_ranges")
    return size_classes.summarise_by_band_table(
        _rows(spark, data_dir, scope), band_ranges
    )


def error_by_size_band(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Compute typical and upper-tail tracking error by direction for each volume and cross-section class."""
    return size_classes.error_by_band(_rows(spark, data_dir, scope))


def object_extremes(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Return the maximum sizes, NORAD ID and shape, and the minimum eccentricity and gap, per satellite name."""
    max_columns = ["mass", "volume", "xsectavg", "norad_cat_id", "shape"]
    return profiles.compute_min_max(
        _rows(spark, data_dir, scope), max_columns, ["eccentricity", "deltat"]
    )


def mean_cross_section(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Compute the mean cross section over all rows, which weights each satellite by how often it is tracked."""
    return _rows(spark, data_dir, scope).agg(
        F.count("*").alias("n_rows"),
        F.count("name").alias("named_rows"),
        F.avg("xsectavg").alias("mean_xsectavg"),
    )


def cadence_vs_worst_error(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Return the update cadence and maximum error for each of the smallest satellites."""
    return accuracy.cadence_vs_worst_error(_rows(spark, data_dir, scope))


def worst_tracked_objects(
    spark: SparkSession, data_dir: str, *, places: int = 3, **scope
) -> DataFrame:
    """Return the satellites with the highest tracking error in each launch, with the launch average."""
    return accuracy.find_worst_tracked(_rows(spark, data_dir, scope), places)


def orbit_decay_rates(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Return the rate of change of each satellite's orbital radius, with its drag term and cross section."""
    return accuracy.compute_decay_rates(_rows(spark, data_dir, scope))


def banded_relation_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **scope
) -> DataFrame:
    """Write and return the points for charts faceted by band, with one partition per chart."""
    return Store(spark, out_dir).publish(
        PANEL_POINTS, charts.build_panel_points(_rows(spark, data_dir, scope))
    )


def radius_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **scope
) -> DataFrame:
    """Write and return the orbital radius time series for each satellite."""
    return Store(spark, out_dir).publish(
        RADIUS_SERIES, charts.radius_series(_rows(spark, data_dir, scope))
    )


def first_n_epochs(
    spark: SparkSession, data_dir: str, *, count: int = 100, **scope
) -> DataFrame:
    """Return the first ``count`` points of each satellite's radius series, to inspect its oscillation."""
    series = _rows(spark, data_dir, scope).select(*EPOCH_KEY, "alt", "deltat")
    return charts.get_earliest_points(series, count).select(
        "norad_cat_id", "point", "epoch", "alt", "deltat"
    )


def relation_sample(
    spark: SparkSession, data_dir: str, *, per_object: int = 20, seed: int = 42, **scope
) -> DataFrame:
    """Draw a weighted, stratified sample for plotting, so frequently tracked satellites do not dominate."""
    columns = [
        "xsectavg",
        "volume",
        "bstar",
        "eccentricity",
        "deltat",
        "erroralong",
        "overallcovariance",
        "alt",
    ]
    return charts.draw_stratified_sample(
        _rows(spark, data_dir, scope).select(*EPOCH_KEY, *columns), per_object, seed
    )


def _rows(spark: SparkSession, data_dir: str, scope: dict) -> DataFrame:
    return study_rows(spark, data_dir, SizeStudy(), scope)
