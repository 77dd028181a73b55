"""Data profiling: value counts, null counts, satellite shape distributions and field samples."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from orbitgauge.functions.columns import array_of_structs
from orbitgauge.operators.extraction import CANONICAL_ORDER
from orbitgauge.operators.tabulation import tabulate
from orbitgauge.orbit.constants import Status
from orbitgauge.schemas import TEXT
from orbitgauge.sources.scratch import materialize

# Satellite shapes reported in the drag study.
LISTED_SHAPES = (
    "Box",
    "Box + 1 Ant",
    "Box + 1 Pan",
    "Box + 1 Pan + 1 Dish + 1 Rod",
    "Box + 1 Rod",
    "Box + 2 Ant",
    "Box + 2 Pan",
    "Box + 2 Pan + 1 Dish",
    "Box + 4 Pan",
    "Hex Cyl + 3 Pan",
)


def count_missing_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each column, count the rows and objects with nulls, and the rows where it is the only null."""
    null_count = F.array_size(
        F.array_remove(F.array(*(F.isnull(name) for name in columns)), False)
    )
    object_counts_df = (
        rows.withColumn("gaps", null_count)
        .groupBy("norad_cat_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("count_if(gaps = 0) AS complete"),
            *(
                F.expr(f"count_if({name} IS NULL) AS missing_{name}")
                for name in columns
            ),
            *(
                F.expr(f"count_if({name} IS NULL AND gaps = 1) AS only_{name}")
                for name in columns
            ),
        )
    )
    return tabulate(
        object_counts_df,
        (
            {
                "feature": name,
                "missing_rows": _sum_or_zero(f"missing_{name}"),
                "missing_objects": F.expr(f"count_if(missing_{name} > 0)"),
                "sole_cause_rows": _sum_or_zero(f"only_{name}"),
                "total_rows": _sum_or_zero("n_rows"),
                "complete_rows": _sum_or_zero("complete"),
            }
            for name in columns
        ),
    )


def count_distinct_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact distinct count for each column, counting null as a value."""
    name_value_pairs = array_of_structs(
        {"name": name, "value": F.col(name).cast("string")} for name in columns
    )
    distinct_df = (
        rows.select(*columns).distinct().select(F.inline(name_value_pairs)).distinct()
    )
    return tabulate(
        distinct_df,
        (
            {
                "column_name": name,
                "distinct_count": F.count_if(F.col("name") == name),
                "has_null": F.count_if(
                    (F.col("name") == name) & F.col("value").isNull()
                )
                > 0,
            }
            for name in columns
        ),
    )


def count_by_category(rows: DataFrame, breakdowns: Mapping[str, Column]) -> DataFrame:
    """Count rows, distinct objects and non-null names per category of each breakdown, excluding null categories."""
    categories = array_of_structs(
        {"breakdown": name, "category": category}
        for name, category in breakdowns.items()
    )
    return (
        rows.select("norad_cat_id", "name", F.inline(categories))
        .filter("category IS NOT NULL")
        .groupBy("breakdown", "category")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("norad_cat_id").alias("objects"),
            F.count("name").alias("named_rows"),
        )
    )


def get_first_non_null_values(
    dataset: DataFrame, columns: Sequence[str], key: str = "name"
) -> DataFrame:
    """Return each column's first non-null value in canonical order for each key, including the null key."""
    # Values rarely change within an object, so pre-aggregate each distinct combination to its earliest epoch.
    group_cols = dict.fromkeys(
        name for name in (key, *CANONICAL_ORDER, *columns) if name != "epoch"
    )
    sort_key = f"struct({', '.join(CANONICAL_ORDER)})"
    return (
        dataset.groupBy(*group_cols)
        .agg(F.min("epoch").alias("epoch"))
        .groupBy(key)
        .agg(
            *(
                F.expr(
                    f"min_by({name}, {sort_key}) FILTER (WHERE {name} IS NOT NULL) AS {name}"
                )
                for name in columns
            )
        )
    )


def shape_prevalence(dataset: DataFrame) -> DataFrame:
    """Count satellites with a scored pair by shape, along with their percentage of all distinct names."""
    flagged_df = dataset.withColumn(
        "scored", F.expr(f"nullif(status = {Status.OK}, false)")
    )
    names_df = materialize(get_first_non_null_values(flagged_df, ["shape", "scored"]))
    return (
        names_df.dropna(subset=["name", "shape"])
        .groupBy("shape")
        .agg(F.count("scored").alias("satellites"))
        .withColumn(
            "percentage",
            100 * F.col("satellites") / names_df.select(F.count("*")).scalar(),
        )
    )


def shape_counts(rows: DataFrame, shapes: Sequence[str] = LISTED_SHAPES) -> DataFrame:
    """Count satellites per listed shape, including zeros. Duplicate names count once, under ``max(shape)``."""
    satellites_df = (
        rows.select("name", "shape")
        .dropna()
        .distinct()
        .groupBy("name")
        .agg(F.max("shape").alias("own"))
    )
    return tabulate(
        satellites_df,
        (
            {"shape": shape, "satellites": F.count_if(F.col("own") == shape)}
            for shape in shapes
        ),
    )


def compute_min_max(
    rows: DataFrame, max_cols: Sequence[str], min_cols: Sequence[str], key: str = "name"
) -> DataFrame:
    """Compute the row count and independent per-column maxima and minima for each non-null key."""
    return (
        rows.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count("*").alias("n_rows"),
            *(F.max(name).alias(f"max_{name}") for name in max_cols),
            *(F.min(name).alias(f"min_{name}") for name in min_cols),
        )
    )


def sample_values(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str], row_index: int
) -> DataFrame:
    """Unpivot the string and numeric ``columns`` of the row at zero-based ``row_index`` into one row per field."""
    null_string = F.lit(None).cast("string")
    null_double = F.lit(None).cast("double")
    fields = array_of_structs(
        {
            "field_name": field.name,
            "sample_text": F.col(field.name) if field.dataType == TEXT else null_string,
            "sample_number": (
                null_double
                if field.dataType == TEXT
                else F.expr(f"double({field.name})")
            ),
        }
        for field in df.schema
        if field.name in columns
        and isinstance(field.dataType, (StringType, NumericType))
    )
    return df.orderBy(*order_by).offset(row_index).limit(1).select(F.inline(fields))


def _sum_or_zero(name: str) -> Column:
    return F.expr(f"coalesce(sum({name}), 0)")
