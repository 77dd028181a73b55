"""Score element sets against earlier sets other than their direct predecessors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitgauge.functions import lines
from orbitgauge.functions.columns import array_of_structs
from orbitgauge.functions.times import seconds_between
from orbitgauge.operators.history import (
    EPOCH_KEY,
    SET_COLUMNS,
    deduplicate_by_epoch,
    pair_sets,
)
from orbitgauge.operators.joins import LookupTable
from orbitgauge.operators.ordering import with_running_max
from orbitgauge.operators.residuals import score_pairs
from orbitgauge.sources.scratch import materialize


def build_horizon_pairs(
    element_sets: DataFrame, horizon_days: Sequence[int]
) -> DataFrame:
    """For each horizon, pair each deduplicated set with the object's latest set at least that many days older.

    The as-of join is implemented as a running maximum over a per-object timeline, where each set appears
    once as a source and once per horizon, shifted back in time. Oversized timelines are split into slices.
    """
    deduplicated_sets = materialize(
        deduplicate_by_epoch(
            element_sets.select("gp_id", *EPOCH_KEY, lines.decode().alias("elements"))
        )
    )
    timeline = (
        deduplicated_sets.withColumn(
            "horizon_days",
            F.explode(F.lit([None, *set(horizon_days)]).cast("array<int>")),
        )
        .withColumn(
            "moment", F.expr("epoch - make_dt_interval(coalesce(horizon_days, 0))")
        )
        .withColumn(
            "source",
            F.expr("if(horizon_days IS NULL, struct(epoch, gp_id, elements), NULL)"),
        )
    )
    return (
        with_running_max(timeline, ["norad_cat_id"], "moment", "source")
        .filter("horizon_days IS NOT NULL AND source IS NOT NULL")
        .selectExpr(
            "*", "source.gp_id AS source_gp_id", "source.elements AS previous_elements"
        )
        .withColumn("deltat", seconds_between("source.epoch", "epoch"))
    )


def classify_outliers(
    element_sets: DataFrame, max_error: float, max_gap: float
) -> DataFrame:
    """Classify pairs with an error of at least ``max_error`` by rescoring with each of their sets skipped.

    If skipping a set brings the error below the threshold, that set is flagged as suspect. Otherwise the
    error is attributed to a gap of at least ``max_gap`` seconds or a persistent orbit change, or is left
    undecided if either rescored error is missing.
    """
    pair_columns = [
        *EPOCH_KEY,
        "gp_id",
        "previous_gp_id",
        "deltat",
        "overallcovariance",
    ]
    scored_pairs = score_pairs(pair_sets(element_sets.select(*SET_COLUMNS)))
    pairs = materialize(
        scored_pairs.select(
            *pair_columns, "previous_epoch", "elements", "previous_elements"
        )
    )
    outliers = pairs.filter(F.col("overallcovariance") >= max_error)

    def explode_endpoints(
        df: DataFrame, skips_current: bool, elements_column: str
    ) -> DataFrame:
        """Emit two rows per pair, each with one set's epoch as ``skipped`` and the other set's elements."""
        current = {
            "skips_current": skips_current,
            "skipped": F.col("epoch"),
            elements_column: F.col("previous_elements"),
        }
        previous = {
            "skips_current": not skips_current,
            "skipped": F.col("previous_epoch"),
            elements_column: F.col("elements"),
        }
        return df.select(*EPOCH_KEY, F.inline(array_of_structs([current, previous])))

    # An outlier and its adjacent pair share the skipped set: it is current in one and previous in the other.
    join_keys = ["norad_cat_id", "skips_current", "skipped"]
    outlier_endpoints = explode_endpoints(outliers, True, "own")
    adjacent_endpoints = LookupTable(outlier_endpoints.select(*join_keys)).join(
        explode_endpoints(pairs, False, "beyond").drop("epoch"),
        join_keys,
        spread_by="skipped",
    )
    leave_one_out_pairs = outlier_endpoints.join(
        adjacent_endpoints, join_keys
    ).selectExpr(
        "*",
        "if(skips_current, beyond, own) AS elements",
        "if(skips_current, own, beyond) AS previous_elements",
    )
    leave_one_out_errors = (
        score_pairs(leave_one_out_pairs)
        .groupBy(*EPOCH_KEY)
        .agg(
            F.expr(
                "max(overallcovariance) FILTER (WHERE skips_current) AS without_current"
            ),
            F.expr(
                "max(overallcovariance) FILTER (WHERE NOT skips_current) AS without_previous"
            ),
        )
    )
    cause_sql = f"""CASE WHEN without_current < {max_error} THEN 'bad_current'
        WHEN without_previous < {max_error} THEN 'bad_previous' WHEN deltat >= {max_gap} THEN 'long_gap'
        WHEN without_current + without_previous IS NOT NULL THEN 'lasting' ELSE 'undecided' END"""
    suspect_id_sql = "CASE cause WHEN 'bad_current' THEN gp_id WHEN 'bad_previous' THEN previous_gp_id END"
    rescored_outliers = outliers.select(*pair_columns).join(
        leave_one_out_errors, list(EPOCH_KEY), "left"
    )
    return rescored_outliers.withColumn("cause", F.expr(cause_sql)).withColumn(
        "suspect_gp_id", F.expr(suspect_id_sql)
    )
