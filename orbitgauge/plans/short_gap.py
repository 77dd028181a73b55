"""Jobs for the exploratory study of residuals with short gaps between observations."""

from pyspark.sql import DataFrame, SparkSession

from orbitgauge.operators import charts, correlation, density, quantiles
from orbitgauge.operators.studies import ShortGapStudy
from orbitgauge.plans.study_runs import RELATION_POINTS, run_study, study_rows
from orbitgauge.schemas import DERIVED_COLUMNS, MEASURES
from orbitgauge.sources.scratch import materialize
from orbitgauge.sources.store import Table

BOX_MEASURES = ("overallcovariance", "deltat")
SURFACES = {
    "gap_error": ("deltat", "overallcovariance"),
    "error_along": ("overallcovariance", "erroralong"),
}
CORRELATED_COLUMNS = (
    "satno",
    "mass",
    "width",
    "height",
    "depth",
    "diameter",
    "span",
    "xsectmin",
    "xsectavg",
    "xsectmax",
    *DERIVED_COLUMNS,
    "deltat",
    *MEASURES,
)


def short_gap_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    study: ShortGapStudy = ShortGapStudy(),
    **scope
) -> DataFrame:
    """Write the study rows and their quantile, correlation, density and chart tables, and return the rows."""
    reports = {
        Table("letter_values"): lambda df: quantiles.letter_values(df, BOX_MEASURES),
        Table("letter_value_outliers"): lambda df: quantiles.letter_value_outliers(
            df, BOX_MEASURES
        ),
        Table("correlation_matrix"): lambda df: correlation.correlation_matrix(
            df, CORRELATED_COLUMNS
        ),
        Table("density_1d"): lambda df: density.estimate_density_curves(
            df, "overallcovariance"
        ),
        Table("density_2d"): lambda df: density.estimate_density_surfaces(df, SURFACES),
        RELATION_POINTS: lambda df: charts.build_study_points(df, study),
    }
    return run_study(spark, data_dir, out_dir, study, reports, scope)


def letter_values(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Compute letter values (nested quantile ranges) of the error and update gap for each satellite."""
    return quantiles.letter_values(
        _materialize_errors(spark, data_dir, scope), BOX_MEASURES
    )


def letter_value_outliers(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Return the errors and update gaps outside each satellite's outermost quantile range."""
    return quantiles.letter_value_outliers(
        _materialize_errors(spark, data_dir, scope), BOX_MEASURES
    )


def correlation_matrix(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Compute pairwise Pearson correlations of the numeric columns to relate physical properties to errors."""
    return correlation.correlation_matrix(
        study_rows(spark, data_dir, ShortGapStudy(), scope), CORRELATED_COLUMNS
    )


def density_1d(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Estimate a smooth density curve of the error for each satellite."""
    return density.estimate_density_curves(
        _materialize_errors(spark, data_dir, scope), "overallcovariance"
    )


def density_2d(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Estimate the joint densities of update gap and error, and of error and its along-track component."""
    return density.estimate_density_surfaces(
        _materialize_errors(spark, data_dir, scope), SURFACES
    )


def _materialize_errors(spark: SparkSession, data_dir: str, scope: dict) -> DataFrame:
    df = study_rows(spark, data_dir, ShortGapStudy(), scope)
    return materialize(
        df.select("name", "norad_cat_id", "epoch", *BOX_MEASURES, "erroralong")
    )
