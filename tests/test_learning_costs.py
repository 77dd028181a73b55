"""Fitting on large datasets avoids expensive operations without changing the results."""

import gc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orbitgauge.learning import binning
from orbitgauge.learning.features import FEATURES, Scaling
from orbitgauge.sources.scratch import materialize


@pytest.fixture(scope="module")
def rows(spark):
    return materialize(
        spark.range(0, 300, numPartitions=2)
        .selectExpr(
            "'A' AS launch_id",
            "id % 40 AS norad_cat_id",
            "id AS epoch",
            "'SMALL' AS rcs_size",
            *(
                f"randn({100 * seed}) AS {name}"
                for seed, name in enumerate(FEATURES)
                if name != "rcs_size"
            ),
        )
        .selectExpr(
            "*",
            "sin(simx) AS errorx",
            "cos(simy) AS errory",
            "simz AS errorz",
            "1D AS overallcovariance",
        )
    )


@pytest.fixture(scope="module")
def scaling(rows):
    return Scaling.fit(rows)


@pytest.fixture
def calls_of(monkeypatch):
    """Provide spy(target, name), which wraps a function and returns a list recording each call's positional args."""

    def spy(target, name):
        calls, original = [], getattr(target, name)
        monkeypatch.setattr(
            target,
            name,
            lambda *args, **kwargs: calls.append(args) or original(*args, **kwargs),
        )
        return calls

    return spy


def test_bin_edges_for_large_input_avoid_posexplode(
    rows, scaling, tiny_slices, calls_of
):
    posexplode_calls = calls_of(F, "posexplode")
    scaled_df = scaling.apply(rows)
    expected = np.quantile(
        [row.scaled for row in scaled_df.collect()], np.arange(1, 8) / 8, axis=0
    ).T
    for edges, quantiles in zip(
        binning.compute_bin_edges(scaled_df, 8), expected, strict=True
    ):
        assert edges == pytest.approx(np.unique(quantiles), abs=1e-12)
    assert not posexplode_calls
