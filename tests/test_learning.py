"""Tests for feature engineering, both ensemble models and the ML jobs."""

import shutil
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orbitgauge.learning import features
from orbitgauge.learning.binning import MAX_TASK_ROWS_KEY
from orbitgauge.learning.features import FEATURES, Scaling, with_train_test_split
from orbitgauge.sources.scratch import materialize
from orbitgauge.sources.store import Store
from tests.support import values

KEY = ["norad_cat_id", "epoch"]


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic data where errorz depends on simz, errorx depends on rcs_size and errory is noise."""
    return materialize(
        spark.range(0, 3000, numPartitions=3)
        .selectExpr(
            "string(id % 4) AS launch_id",
            "id % 40 AS norad_cat_id",
            "id AS epoch",
            *(
                f"rand({i}) AS {name}"
                for i, name in enumerate(
                    ["xsectmax", "xsectmin", "mass", "span", "volume"]
                )
            ),
            "1 AS antennas",
            "int(id % 3) AS pannels",
            "int(id % 50 = 0) AS rods",
            "CASE WHEN id % 7 = 0 THEN 'LARGE' WHEN id % 7 = 1 THEN '' ELSE 'SMALL' END AS rcs_size",
            *(
                f"randn({100 * seed}) AS sim{axis}"
                for seed, axis in enumerate("xyz", 1)
            ),
        )
        .selectExpr(
            "*",
            "double(rcs_size = 'LARGE') AS errorx",
            "randn(900) / 20 AS errory",
            "-tanh(simz) AS errorz",
        )
        .selectExpr(
            "*",
            "sqrt(errorx * errorx + errory * errory + errorz * errorz) AS overallcovariance",
        )
    )


@pytest.fixture
def small_tasks(spark):
    """Cap each task at a fraction of the synthetic rows and change shuffle partitions to mimic another cluster size."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(MAX_TASK_ROWS_KEY, "1100")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.unset(MAX_TASK_ROWS_KEY)
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def reference_metrics(y_true, y_pred):
    mse = ((y_true - y_pred) ** 2).mean()
    return (
        mse,
        (y_true - y_pred).abs().mean(),
        1 - mse / y_true.var(ddof=0) if y_true.nunique() > 1 else None,
    )


def test_split_holds_out_ten_percent_regardless_of_partitioning(spark, planted):
    test_keys = values(with_train_test_split(planted).where("split = 'test'"), *KEY)
    assert abs(len(test_keys) - 300) < 1 + 1.5 * 3000**0.5
    assert len({norad_id for norad_id, _ in test_keys}) > 35
    assert (
        values(
            with_train_test_split(planted.repartition(7)).where("split = 'test'"), *KEY
        )
        == test_keys
    )
    assert (
        values(with_train_test_split(planted, seed=1).where("split = 'test'"), *KEY)
        != test_keys
    )


def test_saved_scaling_preserves_category_codes_and_sparse_counts(
    spark, planted, tmp_path
):
    store = Store(spark, tmp_path)
    store.commit(Scaling.fit(planted).tables("features"))
    new_df = planted.where("rods = 1").replace("LARGE", "HUGE", "rcs_size")
    scaled_df = Scaling.load(store, "features").apply(new_df)
    rods_col = F.col("scaled")[FEATURES.index("rods")].alias("rods")
    assert values(scaled_df.select("rcs_size", "rcs_code", rods_col).distinct()) == [
        ("", 0, 1.0),
        ("HUGE", features.UNSEEN_CLASS, 1.0),
        ("SMALL", 2, 1.0),
    ]


def find_leaf(tree, feature_vector):
    node = 0
    while tree["left"][node] != node:
        node = tree["left"][node] + (
            feature_vector[tree["feature"][node]] > tree["cut"][node]
        )
    return node
