"""Counts and error statistics by size class.

Satellites are identified by non-null name, so objects that share a name count as one. Each satellite
is classified by its maximum value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitgauge.functions.bands import Band, SizeBands
from orbitgauge.functions.columns import array_of_structs, root_mean_square, sum_columns
from orbitgauge.operators.joins import LookupTable
from orbitgauge.operators.quantiles import exact_quantiles
from orbitgauge.operators.tabulation import tabulate
from orbitgauge.sources.scratch import materialize

# Columns that support user-defined bands.
BAND_MEASURES = ("mass", "volume", "xsectavg")


def mass_classes(df: DataFrame, bands: SizeBands = SizeBands()) -> DataFrame:
    """Count satellites and rows per mass class."""
    row_counts = F.struct(
        *(F.count_if(band.holds("mass")).alias(band.name) for band in bands.row_mass)
    )
    per_name = df.groupBy("name").agg(
        F.max("mass").alias("greatest"), row_counts.alias("rows")
    )
    return tabulate(
        per_name,
        (
            {
                "band": band.name,
                "satellites": count,
                "n_rows": _sum_for_band("rows", band),
            }
            for band, count in _satellite_counts(bands.satellite_mass).items()
        ),
    )


def volume_classes(df: DataFrame, bands: SizeBands = SizeBands()) -> DataFrame:
    """Count satellites per volume class, with the total for each band group."""
    counts = _count_by_band_group(df, "volume", bands.satellite_volume)
    return counts.selectExpr(
        "band", "group AS band_group", "satellites", "total AS group_satellites"
    )


def area_classes(df: DataFrame, bands: SizeBands = SizeBands()) -> DataFrame:
    """Count satellites per cross-section class and subclass, with the total for each band set."""
    counts = _count_by_band_group(df, "xsectavg", bands.satellite_area)
    return counts.selectExpr(
        "group AS band_set", "band", "satellites", "total AS set_total"
    )


def cohort_classes(df: DataFrame, bands: SizeBands = SizeBands()) -> DataFrame:
    """Compute the satellite count, row count and mean update gap per range of NORAD catalogue IDs."""
    conditions = {band.name: band.holds("norad_cat_id") for band in bands.cohorts}
    per_name = df.groupBy("name").agg(
        F.max("norad_cat_id").alias("greatest"),
        F.struct(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        ).alias("rows"),
        F.struct(
            *(
                F.sum(F.when(condition, F.col("deltat"))).alias(name)
                for name, condition in conditions.items()
            )
        ).alias("gaps"),
    )
    satellite_counts = _satellite_counts(bands.cohorts)
    return tabulate(
        per_name,
        (
            {
                "cohort": band.name,
                "satellites": satellite_counts[band],
                "total_satellites": sum_columns(satellite_counts.values()),
                "n_rows": _sum_for_band("rows", band),
                "mean_deltat": F.try_divide(
                    _sum_for_band("gaps", band), _sum_for_band("rows", band)
                ),
            }
            for band in bands.cohorts
        ),
    )


def with_bands(
    df: DataFrame, band_sets: dict[str, tuple[str, Sequence[Band]]]
) -> DataFrame:
    """Explode each row into one row per matching band. ``band_sets`` maps a name to a column and its bands."""
    memberships = array_of_structs(
        {"band_set": name, "band": band.name, "inside": band.holds(column)}
        for name, (column, bands) in band_sets.items()
        for band in bands
    )
    return df.select("*", F.inline(memberships)).filter("inside").drop("inside")


def subarea_rows(df: DataFrame, bands: SizeBands = SizeBands()) -> DataFrame:
    """Return each row once per matching small cross-section subclass, with the subclass's row and object counts."""
    columns = [
        "band",
        "norad_cat_id",
        "epoch",
        "name",
        "xsectavg",
        "overallcovariance",
        "eccentricity",
    ]
    banded = materialize(
        with_bands(df, {"subarea": ("xsectavg", bands.row_subarea)}).select(*columns)
    )
    band_counts = banded.groupBy("band").agg(
        F.count("*").alias("band_rows"),
        F.count_distinct("norad_cat_id").alias("band_objects"),
    )
    return banded.join(F.broadcast(band_counts), "band")


def error_by_band(df: DataFrame, bands: SizeBands = SizeBands()) -> DataFrame:
    """Compute the median, 95th percentile and directional RMS errors per volume and cross-section class."""
    keys = ["band_set", "band"]
    error_columns = ["overallcovariance", "erroralong", "errorcross", "errorradial"]
    materialized = materialize(
        df.select("norad_cat_id", "volume", "xsectavg", "deltat", *error_columns)
    )
    banded = with_bands(
        materialized,
        {"volume": ("volume", bands.row_volume), "area": ("xsectavg", bands.row_area)},
    )
    band_stats = banded.groupBy(*keys).agg(
        F.count_distinct("norad_cat_id").alias("objects"),
        *directional_errors(),
        F.avg("deltat").alias("mean_deltat"),
    )
    return (
        exact_quantiles(banded, keys, "overallcovariance", [0.5, 0.95])
        .join(band_stats, keys)
        .selectExpr(
            *keys,
            "n_rows",
            "objects",
            "quantiles[0] AS median_error",
            "quantiles[1] AS p95_error",
            "rms_along",
            "rms_cross",
            "rms_radial",
            "mean_deltat",
        )
    )


def directional_errors() -> list[Column]:
    """Return aggregate expressions for the along-track, cross-track and radial RMS errors."""
    return [
        root_mean_square(f"error{axis}").alias(f"rms_{axis}")
        for axis in ("along", "cross", "radial")
    ]


def summarise_by_band_table(df: DataFrame, band_ranges: DataFrame) -> DataFrame:
    """Compute the row count, object count and mean error for each user-defined band in ``band_ranges``.

    Sizes are object-level attributes, so rows are pre-aggregated by object before the join to the bands.
    """
    object_sizes = (
        df.groupBy("norad_cat_id", *BAND_MEASURES)
        .agg(F.count("*").alias("n_rows"), F.sum("overallcovariance").alias("error"))
        .unpivot(
            ["norad_cat_id", "n_rows", "error"], list(BAND_MEASURES), "measure", "size"
        )
    )
    band_stats = (
        LookupTable(band_ranges)
        .join(
            object_sizes.filter("size IS NOT NULL"),
            ["measure"],
            spread_by="norad_cat_id",
        )
        .filter(
            "(size > lower_bound) IS NOT FALSE AND (size < upper_bound) IS NOT FALSE"
        )
        .groupBy("band_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("norad_cat_id").alias("objects"),
            (F.sum("error") / F.sum("n_rows")).alias("mean_error"),
        )
    )
    labels = band_ranges.select("band_id", "band_set", "band")
    return labels.join(band_stats, "band_id", "left").fillna(0, ["n_rows", "objects"])


def _count_by_band_group(
    df: DataFrame, column: str, bands: Sequence[Band]
) -> DataFrame:
    counts = _satellite_counts(bands)
    totals = {
        group: sum_columns(
            count for band, count in counts.items() if band.group == group
        )
        for group in {band.group for band in bands}
    }
    return tabulate(
        df.groupBy("name").agg(F.max(column).alias("greatest")),
        (
            {
                "band": band.name,
                "group": band.group,
                "satellites": count,
                "total": totals[band.group],
            }
            for band, count in counts.items()
        ),
    )


def _satellite_counts(bands: Sequence[Band]) -> dict[Band, Column]:
    """Map each band to an aggregate that counts the names whose ``greatest`` value falls within it."""
    return {
        band: F.count(F.when(band.holds("greatest"), F.col("name"))) for band in bands
    }


def _sum_for_band(struct_column: str, band: Band) -> Column:
    return F.coalesce(F.sum(F.col(struct_column)[band.name]), F.lit(0))
