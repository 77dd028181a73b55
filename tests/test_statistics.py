"""Tests for estimates and samples against exact single-node results, and for statistics on degenerate columns."""

import math

import numpy as np
import pytest

from orbitgauge.operators import charts, size_classes
from orbitgauge.operators.correlation import correlation_matrix
from orbitgauge.operators.density import (
    estimate_density_curves,
    estimate_density_surfaces,
)
from orbitgauge.plans import archive, short_gap, size, study_runs
from orbitgauge.sources.scratch import materialize
from tests.support import assert_same_rows, run_reference_sql, read_rows, values


def assert_close_to_exact_density(surface, points):
    """Assert that ``surface`` (columns i, j, x, y, density) approximates the exact KDE of ``points`` (n by 2 array)."""
    covariance = np.cov(points.T) * len(points) ** (-1 / 3)
    margins = 3 * np.sqrt(np.diag(covariance))
    xs, ys = np.linspace(
        points.min(axis=0) - margins, points.max(axis=0) + margins, 200
    ).T
    (a, b), (_, c) = np.linalg.inv(covariance)
    exact = np.zeros((200, 200))
    for x, y in points:
        dx, dy = (xs - x)[:, None], (ys - y)[None, :]
        exact += np.exp(-(a * dx * dx + 2 * b * dx * dy + c * dy * dy) / 2)
    exact /= len(points) * 2 * np.pi * np.sqrt(np.linalg.det(covariance))

    grid = surface.sort_values(["i", "j"])
    np.testing.assert_allclose(grid.x, np.repeat(xs, 200), atol=1e-7)
    np.testing.assert_allclose(grid.y, np.tile(ys, 200), atol=1e-7)
    assert (
        grid.density.min() >= 0
        and abs(grid.density - exact.ravel()).max() < 0.01 * exact.max()
    )


def test_short_gap_density_surfaces_match_exact_kde(spark, data_dir, stored_datasets):
    study = run_reference_sql("short_gap_study", data_dir).to_pandas()
    result = short_gap.density_2d(spark, data_dir).toPandas()
    for name, columns in short_gap.SURFACES.items():
        assert_close_to_exact_density(
            result[result.surface == name], study[list(columns)].to_numpy()
        )


def test_density_surfaces_handle_correlated_skewed_and_degenerate_data(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=400)
    columns = {
        "x": x,
        "ridge": 1e4 * x + rng.normal(0, 100, 400),
        "spike": np.append(x[1:] ** 2, 5e3),
    }
    columns |= {"line": 3 * x + 1, "constant": np.full(400, 0.1)}
    df = spark.createDataFrame(
        np.column_stack(list(columns.values())).tolist(), list(columns)
    )
    result = estimate_density_surfaces(
        df, {name: ("x", name) for name in columns}
    ).toPandas()
    assert set(result.surface) == {"ridge", "spike"}
    for name in ("ridge", "spike"):
        assert_close_to_exact_density(
            result[result.surface == name], np.column_stack([x, columns[name]])
        )


def test_density_curves_integrate_to_one_and_skip_constant_groups(spark):
    df = spark.range(9000).selectExpr(
        "element_at(array('large', 'constant', NULL), int(id % 3) + 1) AS name",
        "if(id % 3 = 1, 0.1D, sin(id)) AS x",
    )
    curve = estimate_density_curves(df, "x").toPandas().sort_values("point")
    assert set(curve.name) == {"large"} and np.trapezoid(
        curve.density, curve.x
    ) == pytest.approx(1, abs=1e-3)


def test_correlation_is_null_when_pairwise_complete_rows_have_no_variance(spark):
    df = spark.range(0, 60, numPartitions=7).selectExpr(
        "id AS a",
        "0.1D AS constant",
        "if(id < 30, -id, NULL) AS half",
        "greatest(id, 40) AS late",
        "NULL AS empty",
    )
    cells = {row[:2]: row[2:] for row in correlation_matrix(df, df.columns).collect()}
    assert len(cells) == 25 and all(cells[a, b] == cells[b, a] for a, b in cells)
    assert cells["a", "half"] == (30, pytest.approx(-1))
    assert cells["late", "late"] == (60, pytest.approx(1))
    assert (cells["a", "constant"], cells["half", "late"], cells["a", "empty"]) == (
        (60, None),
        (30, None),
        (0, None),
    )


def test_size_class_ranges_have_overlaps_and_gaps(spark):
    df = spark.createDataFrame(
        [
            ("twin", 1.05, 0.1 * 0.1 * 0.1, 0.1),
            ("twin", 0.5, None, 0.01),
            ("gap", None, 0.00105, 0.0145),
            (None, 10.5, 1e-4, 1.0),
        ],
        "name string, mass double, volume double, xsectavg double",
    )
    assert values(size_classes.mass_classes(df)) == [
        ("micro", 0, 1),
        ("mini", 0, 0),
        ("nano", 1, 2),
        ("pico", 1, 1),
    ]
    assert values(size_classes.volume_classes(df).where("satellites > 0")) == [
        ("1u", "small", 1, 1)
    ]
    assert values(
        size_classes.area_classes(df).where("satellites > 0"), "band", "set_total"
    ) == [
        ("small", 1),
        ("small1", 2),
        ("small2", 2),
    ]


def test_approximate_percentiles_are_within_rank_error_tolerance(
    spark, hostile_data_dir
):
    object_types = {
        row["gp_id"]: row["object_type"]
        for row in read_rows(hostile_data_dir, "element_sets")
    }
    pairs = (
        run_reference_sql("tle_residuals", hostile_data_dir)
        .to_pandas()
        .query("status == 0")
    )
    errors = pairs.groupby(
        pairs.gp_id.map(object_types).fillna("UNKNOWN")
    ).overallcovariance.apply(sorted)
    rows = archive.approx_error_quantiles(spark, hostile_data_dir).collect()
    assert len(rows) == 6 * len(errors)
    for row in rows:
        exact, n = errors[row.object_type], row.n_rows
        low = math.floor((row.pct / 100 - 0.001) * n)
        high = math.ceil((row.pct / 100 + 0.001) * n) + 1
        assert (
            n == len(exact)
            and exact[max(low, 1) - 1] - 1e-6
            <= row.estimate
            <= exact[min(high, n) - 1] + 1e-6
        )


def test_approximate_counts_are_within_five_percent(spark, hostile_data_dir):
    keys_by_period = {}
    for row in read_rows(hostile_data_dir, "element_sets"):
        for period in (f"{row['epoch']:%Y-%m}", f"{row['epoch']:%Y}", "all"):
            keys_by_period.setdefault(period, []).append(
                (row["norad_cat_id"], row["epoch"])
            )
    assert {
        row[0]: row[1:]
        for row in archive.approx_tracked_objects(spark, hostile_data_dir).collect()
    } == {
        period: (
            len(keys),
            *(
                pytest.approx(len(distinct), rel=0.05, abs=2)
                for distinct in (dict(keys), set(keys))
            ),
        )
        for period, keys in keys_by_period.items()
    }


def test_sigma_clipped_statistics_cover_every_scored_pair(spark, data_dir):
    pairs = (
        run_reference_sql("tle_residuals", data_dir).to_pandas().query("status == 0")
    )
    along_track_errors = pairs.groupby("norad_cat_id").erroralong
    rows = archive.clipped_error_stats(spark, data_dir).collect()
    assert {
        row.norad_cat_id: row.n_rows for row in rows
    } == along_track_errors.size().to_dict()
    for row in rows:
        inliers = along_track_errors.get_group(row.norad_cat_id).to_numpy()
        iterations = 0
        while (
            len(inliers) > 10
            and (is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std()).any()
        ):
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        assert row[2:] == pytest.approx(
            (len(inliers), iterations, inliers.mean(), inliers.std()), abs=1e-7
        )


def test_stratified_sample_draws_up_to_twenty_weighted_rows_per_object(
    spark, data_dir, stored_datasets
):
    study = run_reference_sql("size_study", data_dir)
    row_counts = study.to_pandas().groupby("norad_cat_id").size()
    sample = size.relation_sample(spark, data_dir).toArrow()
    weights = sample.to_pandas().groupby("norad_cat_id").weight
    assert weights.size().to_dict() == row_counts.clip(upper=20).to_dict()
    assert weights.sum().to_dict() == pytest.approx(row_counts.to_dict())
    actual = sample.drop(["weight"])
    expected = study.select(actual.column_names).join(
        actual, ["norad_cat_id", "epoch"], join_type="left semi"
    )
    assert_same_rows(actual, expected)


def test_stratified_sample_is_uniform_and_independent_of_partitioning(spark):
    df = materialize(
        spark.range(20_000).selectExpr("id div 10 AS norad_cat_id", "id % 10 AS epoch")
    )
    sample_df = charts.draw_stratified_sample(df, 3, seed=1)
    assert values(sample_df) == values(
        charts.draw_stratified_sample(df.repartition(5), 3, seed=1)
    )
    assert values(sample_df) != values(charts.draw_stratified_sample(df, 3, seed=2))
    assert [
        count for _, count in values(sample_df.groupBy("epoch").count())
    ] == pytest.approx([600] * 10, abs=90)


def test_labelled_points_match_study_rows(spark, data_dir, stored_datasets):
    points_df = study_runs.labelled_points(spark, data_dir)
    for study, [(x, y)] in charts.LABELLED_CHARTS.items():
        expected = run_reference_sql(f"{study}_study", data_dir).select(
            ["norad_cat_id", "epoch", "name", y]
        )
        actual_df = (
            points_df.where(points_df.study == study)
            .withColumnRenamed("y", y)
            .select(expected.column_names)
        )
        assert_same_rows(actual_df, expected.filter(expected[x].is_valid()))
