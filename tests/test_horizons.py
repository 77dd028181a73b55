"""Test multi-day forecasts and outlier classification against a row-by-row scan of each object's history."""

from collections import defaultdict
from datetime import timedelta

import pyarrow as pa
import pytest

from orbitgauge.plans import archive
from tests.support import assert_same_rows, run_reference_sql


@pytest.fixture(scope="module")
def kept_sets(data_dir):
    return run_reference_sql("kept_sets", data_dir).sort_by("epoch")


@pytest.fixture(scope="module")
def histories(kept_sets):
    by_object = defaultdict(list)
    for row in kept_sets.to_pylist():
        by_object[row["norad_cat_id"]].append(row)
    return list(by_object.values())


@pytest.fixture(scope="module")
def score(data_dir, kept_sets):
    """Return a function that computes reference SQL residuals, treating each element set pair as a separate object."""

    def compute_residuals(pairs: list[tuple[dict, dict]]) -> list[dict]:
        element_sets = [
            {**row, "norad_cat_id": pair_id, "gp_id": 2 * pair_id + position}
            for pair_id, pair in enumerate(pairs)
            for position, row in enumerate(pair)
        ]
        views = {"element_sets": pa.Table.from_pylist(element_sets, kept_sets.schema)}
        return (
            run_reference_sql("tle_residuals", data_dir, views)
            .sort_by("norad_cat_id")
            .to_pylist()
        )

    return compute_residuals


def test_forecast_uses_latest_element_set_as_of_horizon_cutoff(
    spark, data_dir, histories, score, either_grouping
):
    matches = [
        (days, candidates[-1], row)
        for history in histories
        for row in history
        for days in (1, 3, 7)
        if (
            candidates := [
                source
                for source in history
                if row["epoch"] - source["epoch"] >= timedelta(days)
            ]
        )
    ]
    expected = [
        residual | row | {"horizon_days": days, "source_gp_id": source["gp_id"]}
        for (days, source, row), residual in zip(
            matches, score([pair for _, *pair in matches])
        )
    ]
    result = archive.forecast_horizons(spark, data_dir)
    assert_same_rows(
        result, pa.Table.from_pylist(expected).select(result.columns), tolerance=1e-6
    )


def test_classifies_outliers_by_skipping_either_element_set(
    spark, data_dir, histories, score
):
    def compute_residuals_by_gp_id(lag: int) -> dict:
        pairs = [pair for history in histories for pair in zip(history, history[lag:])]
        return {
            target["gp_id"]: residual
            for (_, target), residual in zip(pairs, score(pairs))
        }

    lag1 = compute_residuals_by_gp_id(1)
    lag2 = compute_residuals_by_gp_id(2)
    expected = []
    for history in histories:
        for previous, current, following in zip(
            history, history[1:], [*history[2:], {}]
        ):
            residual = lag1[current["gp_id"]]
            if residual["status"] or residual["overallcovariance"] < 5:
                continue
            errors = [
                lag2.get(row.get("gp_id"), {}).get("overallcovariance")
                for row in (following, current)
            ]
            checks = [
                *(err is not None and err < 5 for err in errors),
                residual["deltat"] >= 150_000,
                None not in errors,
            ]
            cause = ["bad_current", "bad_previous", "long_gap", "lasting", "undecided"][
                [*checks, True].index(True)
            ]
            suspect_id = {
                "bad_current": current["gp_id"],
                "bad_previous": previous["gp_id"],
            }.get(cause)
            diagnosis = dict(
                zip(["without_current", "without_previous"], errors),
                cause=cause,
                suspect_gp_id=suspect_id,
            )
            expected.append(
                residual | current | {"previous_gp_id": previous["gp_id"]} | diagnosis
            )
    assert len({row["cause"] for row in expected}) == 5
    result = archive.outlier_causes(spark, data_dir)
    assert_same_rows(
        result, pa.Table.from_pylist(expected).select(result.columns), tolerance=1e-6
    )
