"""Exact quantiles for groups of any size, and the letter-value summaries built on them.

These functions scan their input more than once, so pass a materialized DataFrame.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitgauge.operators.joins import LookupTable
from orbitgauge.operators.slicing import SLICE, Cuts
from orbitgauge.sources.scratch import materialize

# Enough nested boxes for a group of 2^44 rows.
MAX_BOXES = 40


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, probabilities: Sequence[float]
) -> DataFrame:
    """Return ``n_rows`` and an array of ``quantiles`` per group, linearly interpolated at ``q * (n - 1)``.

    Rows with a null value or key are excluded. Spark's ``percentile`` holds a whole group in memory,
    so it is only used when every group is small. Otherwise groups are sorted in slices, and the
    slice row counts determine which slices contain the target ranks.
    """
    values = df.select(*keys, F.col(column).cast("double").alias("value")).dropna()
    probabilities_sql = (
        f"array({', '.join(f'{probability}D' for probability in probabilities)})"
    )
    cuts = Cuts.find(values, keys, "value")
    if not cuts:
        quantiles = F.expr(f"percentile(value, {probabilities_sql})")
        return values.groupBy(*keys).agg(
            F.count("*").alias("n_rows"), quantiles.alias("quantiles")
        )

    positions_sql = f"transform({probabilities_sql}, q -> q * (n_rows - 1))"
    ranks_sql = f"array_distinct(flatten(transform({positions_sql}, place -> array(floor(place), ceil(place)))))"
    lower_sql = "value_at[floor(place)]"
    upper_sql = "value_at[ceil(place)]"
    interpolation_sql = f"if({lower_sql} = {upper_sql}, {lower_sql}, {lower_sql} + (place - floor(place)) * ({upper_sql} - {lower_sql}))"
    return (
        _values_at_ranks(values, cuts, ranks_sql)
        .groupBy(*keys, "n_rows")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias(
                "value_at"
            )
        )
        .withColumn(
            "quantiles",
            F.expr(f"transform({positions_sql}, place -> {interpolation_sql})"),
        )
        .drop("value_at")
    )


def _values_at_ranks(values: DataFrame, cuts: Cuts, ranks_sql: str) -> DataFrame:
    """Return each group's values at the zero-based ranks in ``ranks_sql``, an array expression using ``n_rows``."""
    partition_keys = [*cuts.keys, SLICE]
    sliced_df = cuts.assign(values)
    group_window = Window.partitionBy(*cuts.keys)
    target_ranks = materialize(
        sliced_df.groupBy(*partition_keys)
        .agg(F.count("*").alias("size"))
        .withColumn("n_rows", F.sum("size").over(group_window))
        .withColumn(
            "before", F.sum("size").over(group_window.orderBy(SLICE)) - F.col("size")
        )
        .withColumn("rank", F.explode(F.expr(ranks_sql)))
        .filter("rank >= before AND rank < before + size")
    )
    return (
        sliced_df.groupBy(*partition_keys, "value")
        .agg(F.count("*").alias("ties"))
        .join(target_ranks, partition_keys, "left_semi")
        .withColumn(
            "through",
            F.sum("ties").over(Window.partitionBy(*partition_keys).orderBy("value")),
        )
        .join(target_ranks, partition_keys)
        .filter("rank - before BETWEEN through - ties AND through - 1")
    )


def letter_values(
    df: DataFrame, measures: Sequence[str], key: str = "name"
) -> DataFrame:
    """Compute nested quantile boxes per key and measure. Box ``b`` leaves ``2^-(b+1)`` of the rows in each tail."""
    return (
        _compute_letter_values(_unpivot_measures(df, measures, key), key)
        .withColumn("box", F.expr("explode(sequence(1, boxes))"))
        .selectExpr(
            key,
            "measure",
            "box",
            "n_rows",
            f"quantiles[{MAX_BOXES} - box] AS lower_value",
            f"quantiles[{MAX_BOXES}] AS median_value",
            f"quantiles[{MAX_BOXES} + box] AS upper_value",
        )
    )


def letter_value_outliers(
    df: DataFrame, measures: Sequence[str], key: str = "name"
) -> DataFrame:
    """Return the values strictly outside their key's outermost box, with the ``side`` and ``fence`` crossed."""
    observations = _unpivot_measures(df, measures, key)
    fences = _compute_letter_values(observations, key).selectExpr(
        key,
        "measure",
        f"quantiles[{MAX_BOXES} - boxes] AS low",
        f"quantiles[{MAX_BOXES} + boxes] AS high",
    )
    return (
        LookupTable(fences)
        .join(observations.dropna(subset=[key]), [key, "measure"], spread_by="epoch")
        .filter("observed < low OR observed > high")
        .selectExpr(
            key,
            "measure",
            "norad_cat_id",
            "epoch",
            "observed",
            "if(observed < low, 'low', 'high') AS side",
            "if(observed < low, low, high) AS fence",
        )
    )


def _unpivot_measures(df: DataFrame, measures: Sequence[str], key: str) -> DataFrame:
    id_columns = list(dict.fromkeys([key, "norad_cat_id", "epoch"]))
    return df.unpivot(id_columns, list(measures), "measure", "observed")


def _compute_letter_values(observations: DataFrame, key: str) -> DataFrame:
    """Compute quantiles centred on the median and the number of boxes, ``max(1, floor(log2 n) - 3)``."""
    tail_probabilities = [2.0 ** -(box + 1) for box in range(1, MAX_BOXES + 1)]
    probabilities = [
        *reversed(tail_probabilities),
        0.5,
        *(1 - tail for tail in tail_probabilities),
    ]
    quantiles = exact_quantiles(
        observations, [key, "measure"], "observed", probabilities
    )
    return quantiles.withColumn(
        "boxes", F.expr("greatest(1, length(bin(n_rows)) - 1 - 3)")
    )
