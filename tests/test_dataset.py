"""Tests for joining launches, catalog entries and residuals into the launch dataset."""

import math
import re

import pytest

from orbitgauge.functions.physical import appendage_count
from orbitgauge.operators.catalog import with_derived_properties
from orbitgauge.plans import extraction
from tests.samples import element_set, hours, payload
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    final_plan,
    frame,
    values,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    designators = ["B1", "B1", "B1", "B2", "b1", None, "A1"]
    return write_tables(
        tmp_path_factory.mktemp("launches"),
        element_sets=[
            *(
                element_set(step, step, 1, object_id=designator)
                for step, designator in enumerate(designators)
            ),
            element_set(20, 1, 2, object_id="B2"),
            element_set(21, 24 * 365, 2, object_id="B2"),
            *(element_set(30 + step, step, 3, object_id="A3") for step in (1, 2)),
        ],
        space_objects=[
            payload(1, "A", 1, "A1"),
            payload(2, "B", 1, "B1", mass=1.0),
            payload(3, "B", 1, "B1", mass=2.0),
            payload(4, "B", 2, "B2", mass=math.nan),
            payload(5, "A", 3, "A3"),
            payload(6, "A", 4, "A4"),
            payload(7, "A", 5, "A5", objectclass="Rocket Body"),
        ],
        launch_list=[
            {"list_position": i, "launch_id": name}
            for i, name in enumerate(["B", None, "A", "B"])
        ],
        ignored_objects=[{"norad_cat_id": 3}, {"norad_cat_id": None}],
    )


def test_selects_last_listed_launch_and_latest_entry_per_designator(spark, folder):
    assert values(
        extraction.launch_dataset(spark, folder),
        "epoch",
        "launch_id",
        "norad_cat_id",
        "satno",
        "mass",
    ) == [
        (hours(2), "B", 1, 1, 2.0),
        (hours(3), "B", 1, 2, None),
    ]


def test_reports_designator_mismatches(spark, folder):
    assert values(extraction.designator_mismatches(spark, folder)) == [
        ("A", 1, 5, 1, 0, 3, 1),
        ("B", 1, 5, 1, 1, 2, 1),
    ]


def test_reports_failure_reason_for_objects_without_residuals(spark, folder):
    failed = extraction.failed_objects(spark, folder)
    assert values(failed) == [("A", 4, "no_data", 0, 0), ("B", 2, "single_epoch", 1, 0)]


def test_empty_list_arguments_override_input_tables(spark, folder):
    assert extraction.launch_dataset(spark, folder, launches=[]).isEmpty()
    assert values(
        extraction.launch_dataset(spark, folder, launches=["A"], ignored=[]), "satno"
    ) == [(1,), (3,)]


def test_derives_appendage_counts_and_volume(spark):
    expected = {
        "Box + 1 Pan + 1 Dish + 1 Rod": (0, 1, 1),
        "Hex Cyl + 3 Pan": (0, 3, 0),
        "Box + n Ant + 2 Ant + 4 Ant": (2, 0, 0),
        "Box + 12 Ant": (0, 0, 0),
        "box + 2 pan": (0, 0, 0),
        None: (0, 0, 0),
    }
    entries = [
        payload(0, "A", 1, shape=shape, height=0.1, width=0.1, depth=shape and 0.1)
        for shape in expected
    ]
    derived = with_derived_properties(frame(spark, "space_objects", entries))
    assert {
        row.shape: (row.antennas, row.pannels, row.rods) for row in derived.collect()
    } == expected
    assert values(derived.select("volume").distinct()) == [(None,), (0.1 * 0.1 * 0.1,)]
    assert values(
        derived.select(appendage_count("Ant", many_digits=True).alias("antennas"))
    )[-1] == (12,)


def test_dataset_matches_reference_without_broadcast(
    spark, hostile_data_dir, no_broadcast, either_grouping
):
    expected = run_reference_sql("launch_dataset", hostile_data_dir)
    assert_same_rows(extraction.launch_dataset(spark, hostile_data_dir), expected)


def test_epoch_filter_is_pushed_down_and_element_sets_are_shuffled_once(
    spark, data_dir, capsys
):
    plan = final_plan(
        extraction.launch_dataset(spark, data_dir).select("name", "overallcovariance"),
        capsys,
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert "GreaterThan(epoch" in plan and "tle_line0" not in plan


def test_element_sets_are_parsed_then_shuffled_once_without_broadcast(
    spark, data_dir, capsys, no_broadcast, either_grouping
):
    dataset = extraction.launch_dataset(spark, data_dir).select(
        "name", "overallcovariance"
    )
    dataset.explain("formatted")
    exchanges = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", capsys.readouterr().out
    )
    # Element sets on a split boundary are first deduplicated by object and epoch; ignore that small shuffle.
    [columns] = [
        columns
        for columns, keys in exchanges
        if "epoch#" in columns and "epoch#" not in keys
    ]
    assert "elements#" in columns and "tle_line" not in columns
