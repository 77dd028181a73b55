"""Mitigate data skew by splitting oversized groups into ordered slices, so no task sorts a whole group.

One satellite can account for a third of an archive, and a window over its history would run in a single
task. Order-dependent operators therefore detect such groups first and range-partition them at approximate
quantiles of the order column. The cut points affect only how work is distributed, never the results.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitgauge.functions.columns import all_of
from orbitgauge.schemas import LONG, TIME
from orbitgauge.sources.scratch import materialize

SLICE = "_slice"
ON_CUT = "_on_cut"
GROUP_ROWS = "_rows"

GROUP_ROWS_SETTING = "spark.orbitgauge.maxGroupRows"
DEFAULT_GROUP_ROWS = 20_000

# A group or slice of up to 1 / PIECES_PER_PARTITION of an average shuffle partition does not slow it down.
# The partition count therefore bounds the size of the broadcast tables of oversized groups and cut points.
PIECES_PER_PARTITION = 16
MAX_SLICES = 4096

# The quantile sketch stores doubles and cut points must occur in the data, so values must convert losslessly.
_EXACT_AS_DOUBLE = {
    LONG: "try_cast(double({0}) AS BIGINT) = {0}",
    TIME: "year({0}) BETWEEN 1700 AND 2200",
}


def max_group_rows(spark: SparkSession) -> int:
    """Return the configured limit on rows from one group in a single task."""
    return int(spark.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def max_slices(spark: SparkSession) -> int:
    """Return the maximum number of slices per group, enough to balance load across all shuffle partitions."""
    return min(8 * shuffle_partitions(spark), MAX_SLICES)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def group_sizes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias(GROUP_ROWS))


class OversizedGroups(NamedTuple):
    groups: DataFrame
    most_rows: int
    slice_rows: int


def find_oversized_groups(sizes: DataFrame) -> OversizedGroups | None:
    """Return the largest groups in ``group_sizes`` output that exceed the per-task row limit, or None if none do."""
    spark = sizes.sparkSession
    max_groups = PIECES_PER_PARTITION * shuffle_partitions(spark)
    oversized = sizes.filter(F.col(GROUP_ROWS) > max_group_rows(spark))
    largest = oversized.orderBy(F.desc(GROUP_ROWS)).limit(max_groups).toArrow()
    if not largest.num_rows:
        return None
    row_counts = largest[GROUP_ROWS].to_pylist()
    slice_rows = max(max_group_rows(spark), (sum(row_counts) - 1) // max_groups)
    return OversizedGroups(
        spark.createDataFrame(largest, sizes.schema), row_counts[0], slice_rows
    )


def join_oversized_groups(
    df: DataFrame, group_metadata: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast-join a table with one row per oversized group, using null-safe equality on the join keys."""
    key_aliases = {key: f"_their_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return df.join(
        F.broadcast(group_metadata.withColumnsRenamed(key_aliases)), join_condition, how
    ).drop(*key_aliases.values())


@dataclass(frozen=True)
class Cuts:
    """Ascending cut points for each oversized group, taken from that group's order column values.

    ``crowded`` is true if a single value is frequent enough to fill a slice. Such a value is a cut point.
    """

    table: DataFrame
    keys: tuple[str, ...]
    order: str
    slices: int
    crowded: bool

    @classmethod
    def find(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: str,
        sizes: DataFrame | None = None,
    ) -> "Cuts | None":
        """Return cut points for oversized groups, or None if there are none. Pass ``sizes`` to avoid recounting."""
        oversized = find_oversized_groups(
            group_sizes(df, keys) if sizes is None else sizes
        )
        if oversized is None:
            return None

        slice_rows = oversized.slice_rows
        num_slices = min(
            oversized.most_rows // slice_rows + 1, max_slices(df.sparkSession)
        )
        fractions = ", ".join(f"{step / num_slices}D" for step in range(1, num_slices))
        quantiles = f"percentile_approx({order}, array({fractions}), {10 * num_slices})"
        # Smaller groups use every nth quantile to avoid unnecessarily small slices.
        stride = f"least(greatest(({num_slices}L * {slice_rows}) div {GROUP_ROWS}, 1), {num_slices - 1})"
        is_lossless = _EXACT_AS_DOUBLE.get(df.schema[order].dataType, "true").format(
            order
        )
        cut_points = (
            join_oversized_groups(
                df.select(*keys, order).filter(is_lossless),
                oversized.groups,
                keys,
                "inner",
            )
            .groupBy(*keys, GROUP_ROWS)
            .agg(F.expr(quantiles).alias("_all"))
            .selectExpr(
                *keys,
                f"array_distinct(transform(sequence({stride}, {num_slices - 1}, {stride}), i -> _all[i - 1])) AS _cuts",
                "size(array_distinct(_all)) < size(_all) AS _crowded",
            )
        )
        # The sketch depends on input order, so materialize it to prevent recomputation on task retry.
        cut_points = materialize(cut_points)
        return cls(
            cut_points.drop("_crowded"),
            tuple(keys),
            order,
            num_slices,
            crowded=not cut_points.filter("_crowded").isEmpty(),
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE`` (the number of cut points below the row's value) and ``ON_CUT`` (whether it equals one)."""
        with_cuts = join_oversized_groups(df, self.table, self.keys).withColumn(
            "_below", F.lit(0)
        )
        # Unroll the binary search to keep it in codegen. The SQL generator stops it being inlined into filters.
        for step in (1 << bit for bit in reversed(range(self.slices.bit_length()))):
            increment = f"if(get(_cuts, _below + {step - 1}) < {self.order}, {step}, 0)"
            with_cuts = with_cuts.withColumn("_below", F.expr(f"_below + {increment}"))
        slice_struct = f"struct(_below AS {SLICE}, (get(_cuts, _below) = {self.order}) IS TRUE AS {ON_CUT})"
        return with_cuts.selectExpr(
            "* EXCEPT (_cuts, _below)", f"inline(array({slice_struct}))"
        )

    def replicate(self, groups: DataFrame) -> DataFrame:
        """Replicate each row of ``groups`` once per slice, so that ``SLICE`` can be used as a join key."""
        return (
            join_oversized_groups(groups, self.table, self.keys)
            .withColumn(
                SLICE, F.expr("explode(sequence(0, coalesce(array_size(_cuts), 0)))")
            )
            .drop("_cuts")
        )
