"""Order-dependent operators that stay parallel when group sizes are heavily skewed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitgauge.functions.columns import all_of
from orbitgauge.operators.joins import LookupTable
from orbitgauge.operators.picking import first_per_key
from orbitgauge.operators.slicing import ON_CUT, SLICE, Cuts, max_group_rows
from orbitgauge.sources.scratch import materialize

# monotonically_increasing_id() stores the row number in this many low bits, with the partition ID above them.
_ROW_BITS = 33


@dataclass(frozen=True)
class GroupSelection:
    """The groups to process and the data to join to their rows. Neither join adds a shuffle of the input.

    Attributes:
        groups: One row per selected group, with any columns to add to its rows.
        within: A range predicate on the order column, using the columns of ``groups``. Other rows are excluded.
        details: Any number of rows per group, joined last on all columns shared with the input. An
            unmatched input row is dropped but still serves as the next row's predecessor.
        sizes: Precomputed ``group_sizes`` of the input, if available.
    """

    groups: LookupTable
    within: Column | None = None
    details: DataFrame | None = None
    sizes: DataFrame | None = None

    def narrow(self, df: DataFrame, groups: DataFrame, on: Sequence[str]) -> DataFrame:
        joined_df = df.join(groups, list(on))
        return joined_df if self.within is None else joined_df.filter(self.within)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    lag_columns: Mapping[str, str],
    *,
    tiebreak: Sequence[str] = (),
    wanted: GroupSelection | None = None,
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add lag columns from the previous row in each group; they are null for a group's first row.

    Rows are shuffled and sorted once. In an oversized group, each boundary row ends one slice and is
    duplicated at the start of the next, so every row is in the same slice as its predecessor.

    Args:
        lag_columns: Maps each new column to its source column in the previous row.
        tiebreak: Among rows tied on ``order_by``, only the one that sorts first by these columns is kept.
        wanted: The groups to select. They are broadcast if small; otherwise the join reuses the shuffle.
        derived: Expensive columns to add just before the shuffle; ``lag_columns`` may reference them.
    """
    cuts = Cuts.find(df, keys, order_by, wanted and wanted.sizes)
    partition_keys = [*keys, SLICE] if cuts else list(keys)

    def prepare_for_merge_join(table: DataFrame) -> DataFrame:
        return (cuts.replicate(table) if cuts else table).hint("merge")

    if cuts:
        df = _overlapping_slices(df, cuts, tiebreak)
    if wanted and wanted.groups.small:
        df = wanted.narrow(df, F.broadcast(wanted.groups.table), keys)
    df = df.withColumns(dict(derived or {})).repartition(*partition_keys)
    if wanted and not wanted.groups.small:
        df = wanted.narrow(
            df, prepare_for_merge_join(wanted.groups.table), partition_keys
        )

    window = Window.partitionBy(*partition_keys).orderBy(order_by, *tiebreak)
    df = df.withColumn("_before", F.lag(order_by).over(window))
    if tiebreak:
        df = df.filter(f"_before IS DISTINCT FROM {order_by}")
    df = df.withColumns(
        {name: F.lag(source).over(window) for name, source in lag_columns.items()}
    )
    if cuts:
        df = df.filter(f"{SLICE} = 0 OR _before IS NOT NULL")
    if wanted and wanted.details is not None:
        df = _join_copartitioned(
            df, prepare_for_merge_join(wanted.details), partition_keys
        )
    return df.drop("_before", SLICE)


def _join_copartitioned(
    df: DataFrame, other: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Perform a natural join that shuffles only on ``partition_keys``, matching other columns by range predicate."""
    aliases = {
        name: f"_other_{name}"
        for name in other.columns
        if name in df.columns and name not in partition_keys
    }
    columns_match = all_of(
        F.col(name).between(F.col(alias), F.col(alias))
        for name, alias in aliases.items()
    )
    return (
        df.join(other.withColumnsRenamed(aliases), list(partition_keys))
        .filter(columns_match)
        .drop(*aliases.values())
    )


def _overlapping_slices(
    df: DataFrame, cuts: Cuts, tiebreak: Sequence[str]
) -> DataFrame:
    sliced_df = cuts.assign(df)
    if cuts.crowded and tiebreak:
        # Rows with the same order value cannot be split across slices, so deduplicate them before the shuffle.
        boundary_rows = first_per_key(
            sliced_df.filter(ON_CUT), [*cuts.keys, cuts.order], tiebreak
        )
        sliced_df = sliced_df.filter(~F.col(ON_CUT)).unionByName(boundary_rows)
    slice_ids = F.expr(f"if({ON_CUT}, array({SLICE}, {SLICE} + 1), array({SLICE}))")
    return sliced_df.withColumn(SLICE, F.explode(slice_ids)).drop(ON_CUT)


def with_running_max(
    df: DataFrame, keys: Sequence[str], order_by: str, column: str
) -> DataFrame:
    """Replace ``column`` with its running maximum within each group, including the current row."""
    cuts = Cuts.find(df, keys, order_by)
    if not cuts:
        return df.withColumn(
            column, F.max(column).over(Window.partitionBy(*keys).orderBy(order_by))
        )

    partition_keys = [*keys, SLICE]
    sliced_df = cuts.assign(df).drop(ON_CUT).repartition(*partition_keys)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_maxima = (
        sliced_df.groupBy(*partition_keys)
        .agg(F.max(column).alias("_carried"))
        .withColumn("_carried", F.max("_carried").over(preceding_window))
    )
    slice_running_max = F.max(column).over(
        Window.partitionBy(*partition_keys).orderBy(order_by)
    )
    return (
        sliced_df.join(preceding_maxima, partition_keys)
        .withColumn(column, F.greatest(slice_running_max, "_carried"))
        .select(df.columns)
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[str], output_column: str = "row_index"
) -> DataFrame:
    """Add a consecutive zero-based row index sorted by ``order_by``, which must have no ties.

    Rows are numbered within sorted range partitions, then offset by the sizes of the preceding partitions.
    Only one count per partition is collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn(output_column, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_column, _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        partition_id
    ]
    return indexed_df.withColumn(
        output_column, offset + F.col(output_column).bitwiseAND((1 << _ROW_BITS) - 1)
    )


def with_group_index(
    indexed_df: DataFrame, key: str, index_column: str, output_column: str
) -> DataFrame:
    """Add a zero-based index within each group. Each group's rows must be contiguous in ``index_column``."""
    group_offsets = LookupTable(
        indexed_df.groupBy(key).agg(F.min(index_column).alias("_start"))
    )
    joined_df = group_offsets.join(indexed_df, [key], spread_by=index_column)
    return joined_df.withColumn(
        output_column, F.col(index_column) - F.col("_start")
    ).drop("_start")


def paginate(
    df: DataFrame, order_by: Sequence[str], offsets: Sequence[int], page_size: int
) -> DataFrame:
    """Return ``page_size`` rows starting at each of ``offsets``, with their ``row_index`` and ``page_start``.

    Small offsets need only the top rows from each task; larger offsets require indexing the whole table.
    """
    row_limit = max(offsets) + page_size
    if row_limit <= max_group_rows(df.sparkSession):
        df = materialize(df.orderBy(*order_by).limit(row_limit))
    return (
        with_row_index(df, order_by)
        .withColumn("page_start", F.explode(F.lit(list(offsets)).cast("array<bigint>")))
        .filter(f"row_index >= page_start AND row_index < page_start + {page_size}")
    )
