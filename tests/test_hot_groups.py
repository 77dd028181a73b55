"""Skew-handling operators produce the same results as single-machine reference implementations."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from orbitgauge.operators import charts
from orbitgauge.operators.clipping import sigma_clipped_stats
from orbitgauge.operators.components import find_identity_groups
from orbitgauge.operators.joins import LookupTable
from orbitgauge.operators.ordering import (
    GroupSelection,
    paginate,
    with_previous,
    with_row_index,
    with_running_max,
)
from orbitgauge.operators.quantiles import exact_quantiles
from orbitgauge.operators.slicing import SLICE, Cuts
from tests.support import final_plan, values


@pytest.fixture(scope="module")
def skewed_rows():
    """Return (key, time, id) rows with a hot key and some null keys. A third of the hot key's rows share one time."""
    rng = random.Random(1)
    rows = [
        ("hot", rng.choice([50, rng.randrange(200), rng.randrange(200)]))
        for _ in range(600)
    ]
    rows += [(rng.choice(["a", "b", None]), rng.randrange(40)) for _ in range(60)] + [
        ("alone", 3)
    ]
    return [(key, time, row_id) for row_id, (key, time) in enumerate(rows)]


@pytest.fixture
def skewed(spark, skewed_rows):
    return spark.createDataFrame(skewed_rows, "key string, time long, id long")


def test_with_previous_matches_reference(skewed, skewed_rows, either_grouping):
    deduplicated = {}
    for key, time, row_id in reversed(skewed_rows):
        deduplicated.setdefault(key, {})[time] = row_id
    ordered_ids = [
        [id_by_time[time] for time in sorted(id_by_time)]
        for id_by_time in deduplicated.values()
    ]
    expected = sorted(pair for ids in ordered_ids for pair in zip(ids, [None, *ids]))
    assert (
        values(
            with_previous(skewed, ["key"], "time", {"before": "id"}, tiebreak=["id"]),
            "id",
            "before",
        )
        == expected
    )


def test_with_previous_filters_to_selected_groups_without_broadcast(
    spark, skewed, either_grouping, no_broadcast
):
    groups_df = spark.createDataFrame(
        [("hot", "x"), ("a", "y"), ("absent", "z")], "key string, tag string"
    )
    result_df = with_previous(
        skewed,
        ["key"],
        "time",
        {"before": "id"},
        tiebreak=["id"],
        wanted=GroupSelection(LookupTable(groups_df)),
    )
    unfiltered_df = with_previous(
        skewed, ["key"], "time", {"before": "id"}, tiebreak=["id"]
    )
    assert values(result_df, "id", "before", "tag") == values(
        unfiltered_df.join(groups_df, "key"), "id", "before", "tag"
    )


def test_with_previous_handles_values_beyond_double_precision(spark, tiny_slices):
    df = spark.range(2**55, 2**55 + 200).selectExpr("int(id < 0) AS key", "id")
    lagged_df = with_previous(df, ["key"], "id", {"before": "id"})
    assert values(
        lagged_df.selectExpr("id - before AS step").groupBy("step").count()
    ) == [(None, 1), (1, 199)]


def test_hot_key_is_sliced_evenly_despite_time_skew(spark):
    skewed_df = spark.range(200_000).selectExpr(
        "if(id < 150000, -1, id) AS key", "if(id = 0, -1e15, id) AS time"
    )
    slice_sizes_df = (
        Cuts.find(skewed_df, ["key"], "time")
        .assign(skewed_df)
        .groupBy("key", SLICE)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 25_000


def test_hot_key_is_redistributed_when_input_is_partitioned_by_key(spark):
    df = spark.range(400_000).selectExpr(
        "int(id < 0) AS key", "id AS time", "sha1(string(id)) AS text"
    )
    lagged_df = with_previous(
        df.repartition("key"), ["key"], "time", {"before": "text"}
    )
    partition_sizes_df = lagged_df.groupBy(F.spark_partition_id()).agg(
        F.count("before").alias("rows")
    )
    assert partition_sizes_df.agg(F.max("rows")).first()[0] < 200_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(
    spark, skewed, tiny_slices, no_broadcast, how
):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("alone", 3), (None, 4), ("absent", 5)], ["key", "tag"]
    )
    assert values(
        LookupTable(lookup_df).join(skewed, ["key"], how, spread_by="id")
    ) == values(skewed.join(lookup_df, "key", how))


def test_lookup_broadcasts_by_uncompressed_size_and_falls_back_to_salting(spark):
    # Repeated text compresses to almost nothing in Parquet but takes 100 MB in memory.
    large_lookup = LookupTable(
        spark.range(1000).selectExpr("id AS key", "repeat('x', 100000) AS text")
    )
    assert LookupTable(spark.range(1000)).small and not large_lookup.small

    df = spark.range(400_000).selectExpr(
        "bigint(id < 0) AS key", "id", "sha1(string(id)) AS padding"
    )
    joined_df = large_lookup.join(df, ["key"], spread_by="id")
    partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.max("padding")
    )
    assert max(row.rows for row in partition_sizes_df.collect()) < 200_000


def test_running_max(skewed, skewed_rows, either_grouping):
    sparse_df = skewed.dropna().withColumn(
        "time", F.expr("if(time > 190 OR time = 3, time, NULL)")
    )
    max_by_key, expected = {}, []
    for key, time, row_id in (row for row in skewed_rows if row[0]):
        if time > 190 or time == 3:
            max_by_key[key] = max(time, max_by_key.get(key, time))
        expected.append((row_id, max_by_key.get(key)))
    assert (
        values(with_running_max(sparse_df, ["key"], "id", "time"), "id", "time")
        == expected
    )


def test_row_index_and_pagination(skewed, skewed_rows, either_grouping):
    ids = [
        row_id
        for _, row_id in sorted((time, row_id) for _, time, row_id in skewed_rows)
    ]
    assert values(with_row_index(skewed, ["time", "id"]), "row_index", "id") == list(
        enumerate(ids)
    )
    pages_df = paginate(skewed, ["time", "id"], [1, 2, len(ids) - 1], 2)
    assert values(pages_df, "page_start", "row_index", "id") == [
        (start, index, ids[index])
        for start in (1, 2, len(ids) - 1)
        for index in range(start, min(start + 2, len(ids)))
    ]


def test_row_index_across_range_partitions(spark):
    indexed_df = with_row_index(
        spark.range(300_000).selectExpr("-id AS rank", "sha1(string(id)) AS text"),
        ["rank"],
    )
    assert len(indexed_df.inputFiles()) > 1
    assert indexed_df.filter("row_index != 299999 + rank").isEmpty()


def test_top_n_limit_is_applied_before_shuffle(spark, capsys):
    df = spark.range(1000).selectExpr("id % 3 AS norad_cat_id", "id AS epoch")
    for result_df in (
        charts.get_earliest_points(df, 100),
        charts.draw_stratified_sample(df, 20, seed=1),
    ):
        assert re.search(r"WindowGroupLimit .* Partial", final_plan(result_df, capsys))


def test_quantiles(skewed, skewed_rows, either_grouping):
    probabilities = [0, 0.013, 0.25, 0.5, 0.95, 1]
    result = {
        row.key: row
        for row in exact_quantiles(skewed, ["key"], "time", probabilities).collect()
    }
    assert set(result) == {"hot", "a", "b", "alone"}
    for key, row in result.items():
        times = [time for row_key, time, _ in skewed_rows if row_key == key]
        assert (row.n_rows, row.quantiles) == (
            len(times),
            pytest.approx(list(np.quantile(times, probabilities))),
        )


def test_sigma_clipping(spark, either_grouping):
    rng = np.random.default_rng(3)
    groups = {
        "heavy tails": rng.standard_t(2, 150),
        "ten values": np.array([0.0] * 9 + [1e6]),
        "down to ten": np.array([0.0] * 9 + [1.0, 1e6]),
        "constant after one round": np.array([0.1] * 30 + [9.0]),
        "constant": np.full(40, 0.1),
        "single": np.array([2.5]),
    }
    rows = [(key, float(x)) for key, xs in groups.items() for x in xs] + [
        ("single", None),
        ("no values", None),
    ]
    result = sigma_clipped_stats(
        spark.createDataFrame(rows, "key string, x double"), "key", "x"
    ).collect()
    assert {row.key for row in result} == set(groups)
    for row in result:
        inliers, iterations = groups[row.key], 0
        while (
            len(inliers) > 10
            and np.ptp(inliers)
            and (is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std()).any()
        ):
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        assert (row.n_rows, row.kept_rows, row.rounds) == (
            len(groups[row.key]),
            len(inliers),
            iterations,
        )
        assert (row.bias, row.scatter) == pytest.approx(
            (inliers.mean(), inliers.std()), abs=1e-12
        )


def test_identity_groups_find_connected_components_in_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(1000, 2000), 120)
    rows = [
        (norad_id, f"link {index + offset}")
        for index, norad_id in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [(norad_id, "shared") for norad_id in range(100, 400)] * 2
    rows += [
        (1, None),
        (2, None),
        (3, ""),
        (4, ""),
        (5, "UNKNOWN"),
        (6, "UNKNOWN"),
        (7, "Shared"),
    ]
    expected = [(norad_id, norad_id, 1) for norad_id in range(1, 8)] + [
        (norad_id, 100, 300) for norad_id in range(100, 400)
    ]
    expected += [(norad_id, min(chain), 120) for norad_id in sorted(chain)]
    assert (
        values(
            find_identity_groups(
                spark.createDataFrame(rows, "norad_cat_id long, object_id string")
            )
        )
        == expected
    )
