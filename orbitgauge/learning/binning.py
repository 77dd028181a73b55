"""Bin features into one byte each and quantize labels, as required by both tree model types."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitgauge.learning.column_quantiles import column_quantiles
from orbitgauge.learning.features import FEATURES
from orbitgauge.learning.tree_tasks import RESOLUTION, binned

MAX_BINS = 256

MAX_TASK_ROWS_KEY = "spark.orbitgauge.maxTreeRows"
DEFAULT_MAX_TASK_ROWS = 100_000


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the row limit for building a node's subtree in one task. Affects the plan, not the fitted trees."""
    return int(spark.conf.get(MAX_TASK_ROWS_KEY, str(DEFAULT_MAX_TASK_ROWS)))


def compute_bin_edges(df: DataFrame, num_bins: int) -> list[np.ndarray]:
    """Compute the distinct quantiles of each ``scaled`` feature to use as candidate split thresholds."""
    if not 2 <= num_bins <= MAX_BINS:
        raise ValueError(f"A feature can have 2 to {MAX_BINS} bins")
    columns = [F.col("scaled")[index] for index in range(len(FEATURES))]
    quantiles = column_quantiles(
        df, columns, [i / num_bins for i in range(1, num_bins)]
    )
    return [np.unique(quantiles[feature]) for feature in sorted(quantiles)]


def bucketize_features(edges: Sequence[np.ndarray]) -> Column:
    """Build the ``bins`` column. Each ``scaled`` feature's bin index is the number of edges below its value."""

    @F.arrow_udf("binary")
    def bucketize(scaled: pa.Array) -> pa.Array:
        return binned(edges, scaled)

    return bucketize("scaled").alias("bins")


def quantize_labels(labels: Sequence[str]) -> list[Column]:
    return [F.rint(F.col(name) / RESOLUTION) * RESOLUTION for name in labels]
