"""Model input selection, train/test splitting, and feature encoding and scaling."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitgauge.functions.columns import all_of, array_of_structs
from orbitgauge.learning.column_quantiles import column_quantiles
from orbitgauge.operators.history import EPOCH_KEY
from orbitgauge.operators.joins import LookupTable
from orbitgauge.operators.ordering import with_row_index
from orbitgauge.operators.studies import OUTLIER_KM
from orbitgauge.sources.store import Store, Table

FEATURES = (
    "xsectmax",
    "xsectmin",
    "mass",
    "span",
    "antennas",
    "pannels",
    "rods",
    "volume",
    "rcs_size",
    "simx",
    "simy",
    "simz",
)
LABELS = ("errorx", "errory", "errorz")

SEED = 42
TEST_FRACTION = 0.1

# Code for an RCS size class that was not seen during fitting.
UNSEEN_CLASS = -1

# Each training task returns fixed-size histograms, so small partitions are not worth the overhead.
MIN_ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 5_000_000


def select_model_rows(
    df: DataFrame, labels: Sequence[str] = LABELS, max_error: float = OUTLIER_KM
) -> DataFrame:
    """Select inlier rows with no null features or labels, including their keys; no scaling is applied."""
    return df.filter(is_valid_model_row(labels, max_error)).select(
        *get_model_columns(labels)
    )


def is_valid_model_row(
    labels: Sequence[str] = LABELS, max_error: float = OUTLIER_KM
) -> Column:
    return (F.col("overallcovariance") < max_error) & all_of(
        F.col(name).isNotNull() for name in (*FEATURES, *labels)
    )


def get_model_columns(labels: Sequence[str] = LABELS) -> list[str]:
    return list(
        dict.fromkeys(
            ["launch_id", *EPOCH_KEY, *FEATURES, *labels, "overallcovariance"]
        )
    )


def count_rows_by_filter(
    df: DataFrame, labels: Sequence[str] = LABELS, max_error: float = OUTLIER_KM
) -> DataFrame:
    """Count rows before and after each of the two filters in ``select_model_rows``."""
    is_inlier_sql = f"overallcovariance < {max_error}"
    is_complete_sql = " AND ".join(
        f"{name} IS NOT NULL" for name in (*FEATURES, *labels)
    )
    return df.selectExpr(
        "count(*) AS dataset_rows",
        f"count_if({is_inlier_sql}) AS inlier_rows",
        f"count_if({is_inlier_sql} AND {is_complete_sql}) AS complete_rows",
    )


def with_train_test_split(
    df: DataFrame, seed: int = SEED, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Add ``split`` ('train' or 'test') from a seeded hash of the row key, so it is independent of partitioning."""
    uniform = F.xxhash64(F.lit(seed), *EPOCH_KEY) / 2.0**64 + 0.5
    return df.withColumn(
        "split", F.when(uniform < test_fraction, "test").otherwise("train")
    )


def get_training_partition_count(
    spark: SparkSession, num_rows: int, min_rows: int = MIN_ROWS_PER_TASK
) -> int:
    """Return the number of partitions to use for training."""
    target_partitions = min(
        math.ceil(num_rows / min_rows), spark.sparkContext.defaultParallelism
    )
    return max(target_partitions, math.ceil(num_rows / MAX_ROWS_PER_TASK))


@dataclass(frozen=True)
class Scaling:
    """Ordinal codes for the RCS size classes, and each feature's median and interquartile range (IQR).

    MLlib's ``RobustScaler`` is not used because its quantiles are approximate and it zeroes out features
    with a zero IQR, which would erase sparse counts such as ``rods``. Here a zero IQR is treated as 1.
    """

    class_codes: LookupTable
    medians: Mapping[str, float]
    ranges: Mapping[str, float]

    @classmethod
    def fit(cls, df: DataFrame) -> "Scaling":
        """Encode the classes in sorted order and compute exact quartiles. Scans ``df`` more than once."""
        classes_df = with_row_index(
            df.select("rcs_size").distinct(), ["rcs_size"], "rcs_code"
        )
        codes = LookupTable(
            classes_df.selectExpr("rcs_size", "int(rcs_code) AS rcs_code")
        )
        quartiles_by_index = column_quantiles(
            _encode_rcs_size(df, codes),
            [F.col(_source(name)) for name in FEATURES],
            [0.25, 0.5, 0.75],
        )
        quartiles = {
            name: quartiles_by_index.get(index, (0.0, 0.0, 0.0))
            for index, name in enumerate(FEATURES)
        }
        return cls(
            codes,
            medians={name: median for name, (_, median, _) in quartiles.items()},
            ranges={name: (q3 - q1) or 1.0 for name, (q1, _, q3) in quartiles.items()},
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``rcs_code`` and ``scaled``, the array of scaled features in ``FEATURES`` order.

        A missing feature column raises immediately; a null feature value raises when its row is evaluated.
        """
        missing = [name for name in FEATURES if name not in df.columns]
        if missing:
            raise ValueError(f"The rows lack the features {missing}")
        scaled_exprs = (
            f"""if({name} IS NULL, raise_error('A row lacks the feature {name}'),
                ({_source(name)} - ({self.medians[name]}D)) / {self.ranges[name]}D)"""
            for name in FEATURES
        )
        return _encode_rcs_size(df, self.class_codes).withColumn(
            "scaled", F.expr(f"array({', '.join(scaled_exprs)})")
        )

    def tables(self, name: str) -> dict[Table, DataFrame]:
        """Return the tables to commit to a store so that ``load`` can restore this scaling by ``name``."""
        codes_table, stats_table = _tables(name)
        stats = array_of_structs(
            {"feature": x, "median": self.medians[x], "range": self.ranges[x]}
            for x in FEATURES
        )
        return {
            codes_table: self.class_codes.table,
            stats_table: self.class_codes.table.sparkSession.tvf.inline(stats),
        }

    @classmethod
    def load(cls, store: Store, name: str) -> "Scaling":
        codes_table, stats_table = _tables(name)
        rows = store.read(stats_table).collect()
        medians, ranges = (
            {row.feature: row[column] for row in rows} for column in ("median", "range")
        )
        return cls(LookupTable(store.read(codes_table)), medians, ranges)


def _encode_rcs_size(df: DataFrame, class_codes: LookupTable) -> DataFrame:
    return class_codes.join(df, ["rcs_size"], "left", spread_by="simx").fillna(
        UNSEEN_CLASS, ["rcs_code"]
    )


def _tables(name: str) -> tuple[Table, Table]:
    return Table(f"{name}_class_codes"), Table(f"{name}_scaling")


def _source(feature: str) -> str:
    return "rcs_code" if feature == "rcs_size" else feature
