"""Pearson correlations over pairwise complete rows."""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitgauge.session import pickle_module_by_value

pickle_module_by_value(__name__)

_ASYMMETRIC_STATS = ("mean", "squares", "least", "most")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count and Pearson ``r`` for each ordered column pair, using rows that have both values.

    Each task aggregates its rows with a few matrix products and emits one row per matrix cell. ``r`` is
    null if either column is constant over the pair's rows. This is detected by comparing min and max,
    because rounding error can give a constant column a non-zero variance.
    """
    num_columns = len(columns)
    stats_schema = ", ".join(
        f"{name}_{side} double" for name in _ASYMMETRIC_STATS for side in "ab"
    )
    values = df.select(*(F.col(name).cast("double") for name in columns))
    partial_moments = values.mapInArrow(
        _compute_partial_moments,
        f"cell long, n double, products double, {stats_schema}",
    )

    cell_window = Window.partitionBy("cell")
    means = {
        side: F.sum(F.col("n") * F.col(f"mean_{side}")).over(cell_window)
        / F.sum("n").over(cell_window)
        for side in "ab"
    }
    denominator_sql = " * ".join(
        f"sqrt(sum(squares_{side} + n * off_{side} * off_{side}))" for side in "ab"
    )
    correlation_sql = f"greatest(-1, least(1, sum(products + n * off_a * off_b) / ({denominator_sql})))"
    has_variance_sql = f"min(least_a) < max(most_a) AND min(least_b) < max(most_b) AND nanvl({denominator_sql}, 0) > 0"
    column_names_sql = f"array({', '.join(repr(name) for name in columns)})"
    return (
        partial_moments.withColumns(
            {
                f"off_{side}": F.col(f"mean_{side}") - mean
                for side, mean in means.items()
            }
        )
        .groupBy("cell")
        .agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.expr(f"CASE WHEN {has_variance_sql} THEN {correlation_sql} END AS r"),
        )
        .join(
            df.sparkSession.range(num_columns * num_columns).toDF("cell"),
            "cell",
            "right",
        )
        .selectExpr(
            f"{column_names_sql}[int(cell div {num_columns})] AS column_a",
            f"{column_names_sql}[int(cell % {num_columns})] AS column_b",
            "coalesce(n_rows, 0) AS n_rows",
            "r",
        )
    )


class _Moments(NamedTuple):
    """Square matrices where entry (a, b) describes column a over rows with both a and b. Sums are mean-centred."""

    n: np.ndarray
    products: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    least: np.ndarray
    most: np.ndarray


def _compute_moments(batch: pa.RecordBatch) -> _Moments:
    values = np.array(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    is_valid = ~np.isnan(values)
    column_means = np.nansum(values, axis=1, keepdims=True) / np.maximum(
        is_valid.sum(axis=1, keepdims=True), 1
    )
    centred = np.where(is_valid, values - column_means, 0)
    mask = is_valid.astype(float).T
    n = mask.T @ mask
    mean_offsets = centred @ mask / np.maximum(n, 1)
    min_values, max_values = (
        np.array(
            [
                ufunc.reduce(values[:, row_mask], axis=1, initial=initial)
                for row_mask in is_valid
            ]
        ).T
        for ufunc, initial in ((np.fmin, np.inf), (np.fmax, -np.inf))
    )
    products = centred @ centred.T - n * mean_offsets * mean_offsets.T
    squares = centred**2 @ mask - n * mean_offsets**2
    return _Moments(
        n, products, column_means + mean_offsets, squares, min_values, max_values
    )


def _merge_moments(one: _Moments, other: _Moments) -> _Moments:
    n, delta = one.n + other.n, other.mean - one.mean
    weight = other.n / np.maximum(n, 1)
    return _Moments(
        n,
        one.products + other.products + delta * delta.T * one.n * weight,
        one.mean + delta * weight,
        one.squares + other.squares + delta**2 * one.n * weight,
        np.minimum(one.least, other.least),
        np.maximum(one.most, other.most),
    )


def _compute_partial_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition's moments, mirroring the upper triangle so that the result is exactly symmetric."""
    batch_moments = map(_compute_moments, filter(len, batches))
    for first in batch_moments:
        merged = reduce(_merge_moments, batch_moments, first)
        cells = np.flatnonzero(merged.n)
        a, b = np.sort(np.unravel_index(cells, merged.n.shape), axis=0)
        side_indices = {"a": (a, b), "b": (b, a)}
        side_stats = {
            f"{name}_{side}": getattr(merged, name)[index]
            for name in _ASYMMETRIC_STATS
            for side, index in side_indices.items()
        }
        yield pa.record_batch(
            {
                "cell": cells,
                "n": merged.n[a, b],
                "products": merged.products[a, b],
                **side_stats,
            }
        )
