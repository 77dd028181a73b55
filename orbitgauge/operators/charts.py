"""Build chart data for the studies as long-format tables for any plotting tool."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitgauge.functions.bands import SizeBands
from orbitgauge.functions.columns import array_of_structs
from orbitgauge.functions.physical import orbital_radius
from orbitgauge.operators.history import EPOCH_KEY
from orbitgauge.operators.size_classes import with_bands
from orbitgauge.operators.studies import Study
from orbitgauge.sources.scratch import materialize

# The (x, y) columns of each study's scatter charts.
STUDY_CHARTS = {
    "short_gap": [("deltat", "overallcovariance"), ("errorradial", "errorcross")],
    "drag": [
        *(("bstar", y) for y in ("errorx", "errory", "errorz", "alt")),
        ("xsectmax", "alt"),
        *(
            ("eccentricity", y)
            for y in (
                "erroralong",
                "errorcross",
                "errorradial",
                "errorx",
                "errory",
                "errorz",
            )
        ),
    ],
    "size": [("bstar", "alt"), ("erroralong", "alt")],
}

# The charts whose x axis is the epoch or the satellite's name instead of a number.
LABELLED_CHARTS = {
    "short_gap": [("epoch", "overallcovariance")],
    "drag": [("name", "actualx")],
    "size": [("epoch", "deltat")],
}

# The (x, y) columns of the charts that have one panel per band.
PANEL_CHARTS = {
    "volume": [
        ("overallcovariance", "eccentricity"),
        ("overallcovariance", "deltat"),
        ("erroralong", "bstar"),
    ],
    "area": [
        ("overallcovariance", "eccentricity"),
        ("bstar", "alt"),
        ("erroralong", "bstar"),
        ("erroralong", "alt"),
    ],
    "cohort": [("norad_cat_id", "deltat")],
}


def build_study_points(dataset: DataFrame, *studies: Study) -> DataFrame:
    """Build one point per study, matching row and chart in a single pass over the dataset."""
    charts = {
        study.name: [_numeric_point(x, y) for x, y in STUDY_CHARTS[study.name]]
        for study in studies
    }
    points = _explode_by_chart(
        _explode_by_study(dataset, studies), "study", charts
    ).dropna(subset=["x", "y"])
    return points.select("study", "x_name", "y_name", *EPOCH_KEY, "name", "x", "y")


def build_labelled_points(dataset: DataFrame, *studies: Study) -> DataFrame:
    """Build study points for charts whose x axis is ``epoch`` or ``name``, as indicated by ``x_name``."""
    charts = {
        study.name: [
            {"x_name": x, "y_name": y, "y": F.col(y)}
            for x, y in LABELLED_CHARTS[study.name]
        ]
        for study in studies
    }
    points = _explode_by_chart(
        _explode_by_study(dataset, studies), "study", charts
    ).filter("x_name = 'epoch' OR name IS NOT NULL")
    return points.select("study", "x_name", "y_name", *EPOCH_KEY, "name", "y")


def build_panel_points(df: DataFrame, bands: SizeBands = SizeBands()) -> DataFrame:
    """Build one point per size-study row, matching band and chart defined for that band set."""
    band_sets = {
        "volume": ("volume", bands.row_volume),
        "area": ("xsectavg", bands.row_area),
        "cohort": ("norad_cat_id", bands.cohorts),
    }
    charts = {
        name: [_numeric_point(x, y) for x, y in axes]
        for name, axes in PANEL_CHARTS.items()
    }
    points = _explode_by_chart(with_bands(df, band_sets), "band_set", charts).dropna(
        subset=["x", "y"]
    )
    return points.select("band_set", "band", "x_name", "y_name", *EPOCH_KEY, "x", "y")


def radius_series(df: DataFrame, bands: SizeBands = SizeBands()) -> DataFrame:
    """Return the orbital radius time series, with a cohort label and a flag for the heaviest mass class."""
    cohort = F.coalesce(
        *(F.when(band.holds("norad_cat_id"), band.name) for band in bands.cohorts)
    )
    return df.select(
        *EPOCH_KEY,
        "alt",
        cohort.alias("cohort"),
        bands.row_mass[-1].holds("mass").alias("is_mini"),
    )


def get_earliest_points(df: DataFrame, limit: int) -> DataFrame:
    """Return each object's first ``limit`` rows, numbered from 1. Spark applies the limit per task before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("norad_cat_id").orderBy("epoch")
    )
    return df.withColumn("point", row_number).filter(F.col("point") <= limit)


def draw_stratified_sample(df: DataFrame, rows_per_object: int, seed: int) -> DataFrame:
    """Sample up to ``rows_per_object`` rows for each object, with weights that sum to its original row count.

    Rows are ranked by a seeded hash of their key, so the sample does not depend on row order or partitioning.
    """
    materialized_df = materialize(df)
    row_counts = materialized_df.groupBy("norad_cat_id").agg(
        F.count("*").alias("total")
    )
    sample_window = Window.partitionBy("norad_cat_id").orderBy(
        F.xxhash64(F.lit(seed), *EPOCH_KEY), "epoch"
    )
    return (
        materialized_df.withColumn("draw", F.row_number().over(sample_window))
        .filter(F.col("draw") <= rows_per_object)
        .join(row_counts, "norad_cat_id")
        .select(
            *df.columns,
            (F.col("total") / F.least("total", F.lit(rows_per_object))).alias("weight"),
        )
    )


def _explode_by_study(dataset: DataFrame, studies: Sequence[Study]) -> DataFrame:
    study_flags = array_of_structs(
        {"study": study.name, "admitted": study.admits()} for study in studies
    )
    return (
        dataset.withColumn("alt", orbital_radius())
        .select("*", F.inline(study_flags))
        .filter("admitted")
    )


def _numeric_point(x: str, y: str) -> dict:
    return {
        "x_name": x,
        "y_name": y,
        "x": F.expr(f"double({x})"),
        "y": F.expr(f"double({y})"),
    }


def _explode_by_chart(
    df: DataFrame, key_column: str, charts: dict[str, list[dict]]
) -> DataFrame:
    """Explode each row into one row per chart listed under its ``key_column`` value."""
    matching_charts = F.coalesce(
        *(
            F.when(F.col(key_column) == name, array_of_structs(points))
            for name, points in charts.items()
        )
    )
    return df.select("*", F.inline(matching_charts))
