"""Skew-aware joins to lookup tables that grow with the data, where one key may hold a third of the input rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitgauge.operators.slicing import (
    GROUP_ROWS,
    join_oversized_groups,
    group_sizes,
    max_slices,
    find_oversized_groups,
)
from orbitgauge.schemas import TEXT
from orbitgauge.sources.scratch import materialize

MAX_BROADCAST_BYTES_KEY = "spark.orbitgauge.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 * 2**20


class LookupTable:
    """A materialized table of scalars and numeric arrays whose estimated size determines the join strategy."""

    def __init__(self, table: DataFrame):
        self.table = materialize(table)
        string_sizes = (
            f"coalesce(octet_length(`{field.name}`), 0)"
            for field in table.schema
            if field.dataType == TEXT
        )
        array_sizes = (
            f"8L * coalesce(array_size(`{name}`), 0)"
            for name, dtype in table.dtypes
            if dtype.startswith("array")
        )
        row_bytes_sql = " + ".join(
            [f"{16 * len(table.columns)}L", *string_sizes, *array_sizes]
        )
        size_bytes = self.table.selectExpr(
            f"coalesce(sum({row_bytes_sql}), 0)"
        ).first()[0]
        self.small = size_bytes <= int(
            table.sparkSession.conf.get(
                MAX_BROADCAST_BYTES_KEY, str(DEFAULT_MAX_BROADCAST_BYTES)
            )
        )

    def join(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        *,
        spread_by: str,
        sizes: DataFrame | None = None,
    ) -> DataFrame:
        """Return the equivalent of ``df.join(table, on, how)`` for inner and left join types.

        A small table is broadcast. Otherwise, rows with skewed keys are salted with a hash of
        ``spread_by``, and only the lookup rows for those keys are replicated across the salt values.

        Args:
            sizes: A cheap estimate of ``group_sizes(df, on)``, to avoid computing an expensive input twice.
        """
        on = list(on)
        if self.small:
            return df.join(F.broadcast(self.table), on, how)
        # Without the merge hints, Spark would use the compressed size and might still broadcast the table.
        oversized = find_oversized_groups(
            group_sizes(df, on) if sizes is None else sizes
        )
        if oversized is None:
            return df.join(self.table.hint("merge"), on, how)

        salt_count_sql = f"least(coalesce({GROUP_ROWS}, 0) div {oversized.slice_rows} + 1, {max_slices(df.sparkSession)})"
        salted_df = join_oversized_groups(df, oversized.groups, on).withColumn(
            "_salt", F.expr(f"pmod(xxhash64({spread_by}), {salt_count_sql})")
        )
        replicated_lookup = join_oversized_groups(
            self.table, oversized.groups, on
        ).selectExpr("*", f"explode(sequence(0, {salt_count_sql} - 1)) AS _salt")
        return (
            salted_df.drop(GROUP_ROWS)
            .join(replicated_lookup.drop(GROUP_ROWS).hint("merge"), [*on, "_salt"], how)
            .drop("_salt")
        )


def prepare_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping keys to a potentially skewed DataFrame.

    Spark would otherwise reuse the aggregate's partitioning, and adaptive query execution only splits
    a hot key when both sides are shuffled for the join itself.
    """
    return aggregated_df.hint("rebalance")
