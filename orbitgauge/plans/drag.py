"""Jobs for the drag study, which relates residuals to the drag term, eccentricity and orbital radius."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitgauge.operators import accuracy, charts, profiles
from orbitgauge.operators.extraction import CANONICAL_ORDER, Extraction
from orbitgauge.operators.studies import DragStudy
from orbitgauge.plans.study_runs import RELATION_POINTS, run_study, study_rows
from orbitgauge.sources.store import Table


def drag_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    study: DragStudy = DragStudy(),
    **scope
) -> DataFrame:
    """Write the study rows, filter counts, shape counts and chart points, and return the rows."""
    reports = {
        Table("shape_counts"): profiles.shape_counts,
        RELATION_POINTS: lambda df: charts.build_study_points(df, study),
    }
    return run_study(spark, data_dir, out_dir, study, reports, scope)


def shape_counts(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Count the study's satellites for each of the ten listed shapes, including zero counts."""
    return profiles.shape_counts(study_rows(spark, data_dir, DragStudy(), scope))


def error_growth_by_gap(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Compute error growth by hours since the previous element set, for low, medium and high drag."""
    return accuracy.compute_error_growth(
        study_rows(spark, data_dir, DragStudy(), scope)
    )


def least_eccentric_row(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Return the study row with the lowest eccentricity, breaking ties by canonical order."""
    return (
        Extraction.load(spark, data_dir, **scope)
        .dataset()
        .filter(DragStudy().admits() & F.col("eccentricity").isNotNull())
        .orderBy("eccentricity", *CANONICAL_ORDER)
        .limit(1)
        .select(
            "launch_id",
            "norad_cat_id",
            "epoch",
            "name",
            "eccentricity",
            "bstar",
            "overallcovariance",
        )
    )
