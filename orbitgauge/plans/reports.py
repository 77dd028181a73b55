"""Jobs that profile the dataset. By default they use the same long window as the ML jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitgauge.functions.columns import all_of
from orbitgauge.learning.features import FEATURES
from orbitgauge.operators import profiles
from orbitgauge.operators.extraction import (
    CANONICAL_ORDER,
    DATASET_COLUMNS,
    STUDY_END,
    STUDY_START,
    Extraction,
    pair_within,
)
from orbitgauge.operators.joins import LookupTable
from orbitgauge.operators.studies import OUTLIER_KM, DragStudy
from orbitgauge.schemas import ATTRIBUTES, DERIVED_COLUMNS, PAYLOAD_CATALOG
from orbitgauge.sources.scratch import materialize
from orbitgauge.sources.store import Store, Table
from orbitgauge.sources.tables import read_table

DICTIONARY = Table("dictionary", partition_by=("field_group",))
SHAPE_PREVALENCE = Table("shape_prevalence")
SATELLITE_NAMES = Table("satellite_names")


def data_dictionary(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sample_position: int = 10,
    **scope
) -> DataFrame:
    """Write and return each documented field's unit, description and sample value, partitioned by field group.

    Samples come from the row at the zero-based ``sample_position`` in the ordered catalog or dataset.
    Also writes the shape prevalence and the count of distinct satellite names.
    """
    extraction = Extraction.load_long(spark, data_dir, **scope)
    field_notes = read_table(spark, data_dir, "field_notes")
    documented_fields = (
        field_notes.filter(F.col("field_name").isin(*DATASET_COLUMNS))
        .select("field_name")
        .distinct()
        .collect()
    )
    fields = sorted(
        {"name", "shape", "status", *(row.field_name for row in documented_fields)}
    )
    dataset = materialize(
        extraction.dataset().select(*dict.fromkeys([*CANONICAL_ORDER, *fields]))
    )

    payloads = LookupTable(extraction.launches()).join(
        extraction.catalog(), ["launch_id"], spread_by="satno"
    )
    payload_order = ["launch_position", "satno", "entry_id"]
    payload_samples = profiles.sample_values(
        payloads, PAYLOAD_CATALOG.names, payload_order, sample_position
    )
    residual_samples = profiles.sample_values(
        dataset, fields, CANONICAL_ORDER, sample_position
    )
    samples = payload_samples.withColumn(
        "field_group", F.explode(F.lit(["physical", "derived"]))
    ).unionByName(residual_samples.withColumn("field_group", F.lit("residual")))

    store = Store(spark, out_dir)
    store.commit(
        {
            DICTIONARY: field_notes.join(
                samples, ["field_name", "field_group"], "left"
            ),
            SHAPE_PREVALENCE: profiles.shape_prevalence(dataset),
            SATELLITE_NAMES: profiles.count_distinct_values(dataset, ["name"]),
        }
    )
    # Partition directory names do not distinguish an empty string from null.
    return store.read(DICTIONARY).fillna("", ["field_group"])


def shape_prevalence(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Return the count and percentage of satellites with each shape."""
    return profiles.shape_prevalence(
        Extraction.load_long(spark, data_dir, **scope).dataset()
    )


def satellite_profiles(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Return one row per satellite name, with the first non-null value of each property."""
    columns = [
        "launch_id",
        *(name for name in ATTRIBUTES if name != "name"),
        *DERIVED_COLUMNS,
        "rcs_size",
        "epoch",
    ]
    dataset = Extraction.load_long(spark, data_dir, **scope).dataset(scored=False)
    return profiles.get_first_non_null_values(
        dataset.filter("name IS NOT NULL"), columns
    )


def distinct_values(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Count distinct names, objects, launches, shapes and radar size classes."""
    dataset = Extraction.load_long(spark, data_dir, **scope).dataset(scored=False)
    return profiles.count_distinct_values(
        dataset, ["name", "norad_cat_id", "launch_id", "shape", "rcs_size"]
    )


def missing_value_profile(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Count missing values per feature to show why rows are dropped from the ML dataset."""
    dataset = Extraction.load_long(spark, data_dir, **scope).dataset()
    return profiles.count_missing_values(
        dataset.filter(F.col("overallcovariance") < OUTLIER_KM), FEATURES
    )


def group_sizes(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Measure class imbalance by counting inliers and drag study rows by shape, and ML rows by radar size."""
    is_inlier = F.col("overallcovariance") < OUTLIER_KM
    in_ml_dataset = is_inlier & all_of(F.col(name).isNotNull() for name in FEATURES)
    in_drag_study = DragStudy().admits() & pair_within(
        F.lit(STUDY_START), F.lit(STUDY_END)
    )
    breakdowns = {
        "inlier_shape": F.when(is_inlier, F.col("shape")),
        "ml_rcs_size": F.when(in_ml_dataset, F.col("rcs_size")),
        "drag_shape": F.when(in_drag_study, F.col("shape")),
    }
    counts = profiles.count_by_category(
        Extraction.load_long(spark, data_dir, **scope).dataset(), breakdowns
    )
    # The ML dataset has no name column, so named_rows is null for that breakdown.
    return counts.withColumn(
        "named_rows", F.when(F.col("breakdown") != "ml_rcs_size", F.col("named_rows"))
    )
