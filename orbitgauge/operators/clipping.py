"""Mean and standard deviation after iterative sigma clipping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitgauge.operators.joins import LookupTable
from orbitgauge.operators.slicing import max_group_rows
from orbitgauge.sources.scratch import materialize

# Groups with this many values or fewer are too small for outlier detection.
SMALL_GROUP_THRESHOLD = 10


def sigma_clipped_stats(
    df: DataFrame, key: str, column: str, num_sigmas: float = 3
) -> DataFrame:
    """Per key, drop values over ``num_sigmas`` standard deviations from the mean until convergence, then summarise.

    Returns ``n_rows``, ``kept_rows``, the number of ``rounds`` that removed values, and the remaining values'
    mean (``bias``) and population standard deviation (``scatter``). Each group within the row limit
    is clipped as a single array; larger groups are clipped together, with one aggregation per iteration.
    """
    values = materialize(df.select(key, F.col(column).alias("value")).dropna())
    row_counts = values.groupBy(key).agg(F.count("*").alias("n_rows"))
    initial_state = ["0 AS rounds", "double('-inf') AS low", "double('inf') AS high"]
    large_groups = LookupTable(
        row_counts.filter(F.col("n_rows") > max_group_rows(df.sparkSession)).selectExpr(
            "*", *initial_state
        )
    )
    small_group_stats = _clip_arrays(
        large_groups.join(values, [key], "left_anti", spread_by="value"),
        key,
        num_sigmas,
    )
    if large_groups.table.isEmpty():
        return small_group_stats
    large_group_values = materialize(
        large_groups.join(values, [key], "left_semi", spread_by="value")
    )
    return small_group_stats.unionByName(
        _clip_iteratively(large_group_values, large_groups, key, num_sigmas)
    )


def _clip_arrays(values: DataFrame, key: str, num_sigmas: float) -> DataFrame:
    def bind_moments(array_sql: str, result_sql: str) -> str:
        """Build SQL that evaluates ``result_sql`` with the array's ``mean`` and ``variance`` in scope."""
        mean_sql = (
            f"aggregate({array_sql}, 0D, (total, x) -> total + x) / size({array_sql})"
        )
        variance_sql = f"aggregate({array_sql}, 0D, (total, x) -> total + (x - mean) * (x - mean)) / size({array_sql})"
        return f"transform(array({mean_sql}), mean -> transform(array({variance_sql}), variance -> {result_sql})[0])[0]"

    inliers_sql = bind_moments(
        "state.kept",
        f"filter(state.kept, x -> abs(x - mean) <= {num_sigmas} * sqrt(variance))",
    )
    stop_condition = f"""size(state.kept) = state.before OR size(state.kept) <= {SMALL_GROUP_THRESHOLD}
        OR array_min(state.kept) = array_max(state.kept)"""
    # Every iteration but the last removes a value, so folding over the array gives enough steps to converge.
    clip_sql = f"""aggregate(values, named_struct('kept', values, 'before', -1, 'passes', 0), (state, step) ->
        if({stop_condition}, state,
            named_struct('kept', {inliers_sql}, 'before', size(state.kept), 'passes', state.passes + 1)))"""
    return (
        values.groupBy(key)
        .agg(F.sort_array(F.collect_list("value")).alias("values"))
        .selectExpr(key, "bigint(size(values)) AS n_rows", f"inline(array({clip_sql}))")
        .selectExpr(
            key,
            "n_rows",
            "bigint(size(kept)) AS kept_rows",
            "passes - int(size(kept) = before) AS rounds",
            f"{bind_moments('kept', 'mean')} AS bias",
            f"{bind_moments('kept', 'sqrt(variance)')} AS scatter",
        )
    )


def _clip_iteratively(
    values: DataFrame, bounds: LookupTable, key: str, num_sigmas: float
) -> DataFrame:
    """Clip large groups. The remaining values always form an interval, so each iteration only tightens a key's bounds."""
    lower_sql = f"bias - {num_sigmas} * scatter"
    upper_sql = f"bias + {num_sigmas} * scatter"
    state_updates = {
        "rounds": F.expr("rounds + int(clips)"),
        "low": F.expr(f"if(clips, greatest(low, {lower_sql}), low)"),
        "high": F.expr(f"if(clips, least(high, {upper_sql}), high)"),
    }
    while True:
        bounds = LookupTable(
            bounds.join(values, [key], spread_by="value")
            .filter("value BETWEEN low AND high")
            .groupBy(key, "n_rows", *state_updates)
            .agg(
                F.count("*").alias("kept_rows"),
                F.avg("value").alias("bias"),
                F.stddev_pop("value").alias("scatter"),
                F.min("value").alias("least"),
                F.max("value").alias("most"),
            )
            .withColumn(
                "clips",
                F.expr(
                    f"kept_rows > {SMALL_GROUP_THRESHOLD} AND least < most AND (least < {lower_sql} OR most > {upper_sql})"
                ),
            )
            .withColumns(state_updates)
        )
        if bounds.table.filter("clips").isEmpty():
            return bounds.table.select(
                key, "n_rows", "kept_rows", "rounds", "bias", "scatter"
            )
