"""Deduplicate to one full row per key.

These operators use aggregations instead of windows to benefit from map-side partial aggregation:
a key with millions of duplicates shuffles only one row per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, with ``aggregates`` computed over all rows for that key."""
    return _select_row_per_key(F.min_by, df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, with ``aggregates`` computed over all rows for that key."""
    return _select_row_per_key(F.max_by, df, keys, order_by, aggregates)


def _select_row_per_key(
    agg_func: Callable,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    selected_row = agg_func(
        F.expr(f"struct({', '.join(f'`{name}`' for name in value_columns)})"),
        F.struct(*order_by),
    )
    return (
        df.groupBy(*keys)
        .agg(
            selected_row.alias("_picked"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .select(*keys, "_picked.*", *aggregates)
    )
