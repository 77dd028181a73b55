"""Tests for decoding element sets, pairing them and computing their residuals."""

import math
import random
from datetime import datetime

import pyarrow.compute as pc
import pytest

from orbitgauge.functions import lines
from orbitgauge.operators import history
from orbitgauge.operators.residuals import score_lines
from orbitgauge.orbit.constants import Status
from orbitgauge.orbit.propagation import with_deep_space_flag
from orbitgauge.plans import archive
from orbitgauge.schemas import MEASURES
from orbitgauge.sources.scratch import materialize
from tests.samples import element_set, hours
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    final_plan,
    frame,
    values,
    write_tables,
)

# Two published TLEs for one satellite, a day apart. LATER is padded with zeros and plus signs, EARLIER with spaces.
LATER = (
    "1 39416U 13066A   16002.76110523 +.00000398 +00000-0 +54149-4 0  9990",
    "2 39416 097.7110 067.5703 0041210 195.3492 164.6476 14.83425137114401",
)
EARLIER = (
    "1 39416U 13066A   16001.81675900  .00000428  00000-0  57846-4 0  9991",
    "2 39416  97.7111  66.6585 0041130 198.4629 161.5095 14.83424384114290",
)
# Their position residual (x, y, z and magnitude) in km, computed with the reference SGP4 implementation.
EXPECTED_RESIDUAL = (
    0.016149681323440745,
    0.055385587249475066,
    0.02879765662344574,
    0.06448007838720261,
)


@pytest.fixture(scope="module")
def troubled_dir(tmp_path_factory):
    """Write synthetic element sets with one object for each pair failure mode."""
    element_sets = [
        *(element_set(10 + step, step + 1, 1) for step in range(3)),
        *(
            element_set(
                20 + step, step + 1, 2, **({"tle_line2": "cut"} if step == 1 else {})
            )
            for step in range(4)
        ),
        element_set(30, 1, 3, motion=2.0),
        element_set(31, 2, 3),
        element_set(32, 3, 3, motion=1.0),
        element_set(33, 4, 3, motion=18.0),
        element_set(40, 1, 4, motion=16.0, eccentricity=0.01, drag=" 50000-1"),
        element_set(41, 2000, 4),
        element_set(50, 1, 5),
    ]
    return write_tables(tmp_path_factory.mktemp("troubled"), element_sets=element_sets)


def test_known_pair_matches_reference_residual(spark):
    pair_df = spark.createDataFrame(
        [LATER + EARLIER], ["tle_line1", "tle_line2", "tle_line1min1", "tle_line2min1"]
    )
    row = score_lines(pair_df).first()
    assert (row.errorx, row.errory, row.errorz, row.overallcovariance) == pytest.approx(
        EXPECTED_RESIDUAL, abs=1e-9
    )
    assert (
        row.errorcross**2 + row.erroralong**2 + row.errorradial**2
        == pytest.approx(row.overallcovariance**2)
    )
    assert row.elapsed_minutes * 60 == pytest.approx(81591.514272, abs=1e-9)


@pytest.mark.parametrize(
    "old, new, along, cross, radial",
    [
        # At the orbit's northernmost point, 6,900 km from Earth's centre, 0.1 degrees corresponds to 12 km.
        (" 90.0000 ", " 90.1000 ", 12.1, 0, 0),
        (" 97.5000 ", " 97.6000 ", 0, 12.1, 0),
        # Reducing mean motion by 1 part in 1,510 increases the semi-major axis by two thirds of that fraction.
        (" 15.10000000", " 15.09000000", 0, 0, 3.05),
    ],
)
def test_along_track_cross_track_and_radial_sign_conventions(
    spark, old, new, along, cross, radial
):
    line1, line2 = (element_set(1, 0)[name] for name in ("tle_line1", "tle_line2"))
    columns = ["tle_line1", "tle_line2", "tle_line1min1", "tle_line2min1"]
    row = score_lines(
        spark.createDataFrame([(line1, line2.replace(old, new), line1, line2)], columns)
    ).first()
    assert (row.erroralong, row.errorcross, row.errorradial) == pytest.approx(
        (along, cross, radial), abs=0.1
    )


def test_decodes_tle_fields(spark):
    rows = [
        element_set(i, 1, tle_line1=line1, tle_line2=line2)
        for i, (line1, line2) in enumerate([EARLIER, LATER])
    ]
    decoded_df = history.decode_sets(frame(spark, "element_sets", rows + rows))
    assert values(
        decoded_df, "line_epoch", "bstar", "inclination", "eccentricity", "rev_at_epoch"
    ) == [
        (datetime(2016, 1, 1, 19, 36, 7, 977600), 0.57846e-4, 97.7111, 0.004113, 11429),
        (datetime(2016, 1, 2, 18, 15, 59, 491872), 0.54149e-4, 97.711, 0.004121, 11440),
    ]


def test_single_character_corruptions_match_reference_sql(spark, tmp_path):
    # Generate corrupt TLEs by overwriting each position of each line in turn.
    corruptions = [
        {name: line[:position] + character + line[position + 1 :]}
        for name, line in zip(["tle_line1", "tle_line2"], LATER)
        for position in range(70)
        for character in ("", " ", "0", "9", "-", "x", "\r", "٣")
    ]
    valid_fields = {
        "tle_line1": LATER[0],
        "tle_line2": LATER[1],
        "epoch": datetime(2016, 1, 2, 18, 15, 59, 491872),
    }
    element_sets = [
        element_set(index, 1, **valid_fields | override)
        for index, override in enumerate(corruptions)
    ]
    input_dir = write_tables(tmp_path, element_sets=element_sets)
    for job in (
        archive.parse_tle_table,
        archive.tle_line_audit,
        archive.state_at_epoch,
    ):
        assert_same_rows(
            job(spark, input_dir), run_reference_sql(job.__name__, input_dir)
        )


def test_pairing_keeps_lowest_duplicate_id_and_partitions_by_object(
    spark, either_grouping
):
    rows = (
        [element_set(100 + step, step) for step in range(12)]
        + [element_set(7, 3)] * 20
        + [element_set(8, 3, 2)]
    )
    pairs_df = history.pair_sets(frame(spark, "element_sets", rows))
    expected_ids = [100, 101, 102, 7, *range(104, 112)]
    assert values(pairs_df, "epoch", "previous_gp_id", "gp_id", "deltat") == [
        (hours(step), expected_ids[step - 1], expected_ids[step], 3600)
        for step in range(1, 12)
    ]


def test_pairing_without_ids_breaks_ties_on_tle_lines(spark):
    rows = [element_set(0, 1), element_set(0, 2, motion=15.2), element_set(0, 2)]
    pairs_df = history.pair_sets(
        frame(spark, "element_sets", rows).drop("gp_id"),
        tiebreak=["tle_line1", "tle_line2"],
    )
    assert values(pairs_df, "tle_line2") == [
        (min(row["tle_line2"] for row in rows[1:]),)
    ]


def test_time_deltas_keep_microsecond_precision_across_dst_change(spark):
    epochs = [
        datetime(2022, 3, 13, 1, 59, 59, 999999),
        datetime(2022, 3, 13, 2, 30),
        datetime(2022, 3, 13, 3, 30),
    ]
    df = frame(
        spark,
        "element_sets",
        [element_set(i, 1, epoch=epoch) for i, epoch in enumerate(epochs)],
    )
    assert values(history.pair_sets(df), "deltat") == [(1800.000001,), (3600.0,)]


def test_invalid_element_set_affects_only_its_own_pairs(spark, troubled_dir):
    rows = archive.tle_residuals(spark, troubled_dir).orderBy("gp_id").collect()
    assert {row.gp_id: row.status for row in rows} == {
        11: Status.OK,
        12: Status.OK,
        21: Status.MALFORMED,
        22: Status.MALFORMED,
        23: Status.OK,
        31: Status.DEEP_SPACE,
        32: Status.DEEP_SPACE,
        33: Status.DECAYED,
        41: Status.MEAN_ECCENTRICITY,
    }
    assert all(
        (row[name] is None) == (row.status != Status.OK)
        for row in rows
        for name in MEASURES
    )
    for job in (
        archive.tle_residuals,
        archive.propagate_to_next_epoch,
        archive.propagation_status,
    ):
        assert_same_rows(
            job(spark, troubled_dir), run_reference_sql(job.__name__, troubled_dir)
        )


def test_strict_mode_drops_objects_with_any_failed_pair(spark, troubled_dir):
    assert values(archive.tle_residuals(spark, troubled_dir, strict=True), "gp_id") == [
        (11,),
        (12,),
    ]


@pytest.mark.parametrize("folder", ["troubled_dir", "data_dir"])
def test_complete_model_fills_in_only_deep_space_residuals(spark, request, folder):
    folder = request.getfixturevalue(folder)
    full_df = materialize(archive.complete_residuals(spark, folder))
    near_df = spark.createDataFrame(
        run_reference_sql("tle_residuals", folder), full_df.schema
    )
    deep_ids_df = near_df.filter(f"status = {Status.DEEP_SPACE}").select("gp_id")
    assert_same_rows(
        full_df.join(deep_ids_df, "gp_id", "left_anti"),
        near_df.join(deep_ids_df, "gp_id", "left_anti"),
    )

    deep_df = (
        full_df.join(deep_ids_df, "gp_id")
        .filter(f"status != {Status.MALFORMED}")
        .drop("gp_id", "previous_gp_id")
    )
    assert deep_df.filter(f"status = {Status.OK}").count() >= 2
    assert_same_rows(archive.deep_space_residuals(spark, folder), deep_df)


def test_extreme_orbits_return_status_without_errors_or_nans(spark, tmp_path):
    # Synthetic, well-formed TLEs with extreme values.
    rng = random.Random(6)
    rows = []
    for gp_id in range(4000):
        row = element_set(
            gp_id,
            rng.uniform(0, 48),
            gp_id % 400,
            motion=rng.choice(
                [
                    1e-8,
                    1.0027,
                    2.006,
                    6.4,
                    17.04,
                    99.9,
                    rng.uniform(0.1, 17),
                    rng.uniform(14, 17),
                ]
            ),
            eccentricity=rng.choice(
                [0, 1e-7, 1e-4, 0.9999999, rng.random(), rng.random() / 50]
            ),
            drag=rng.choice(
                [" 00000-0", " 99999+9", "-99999+0", " 12345-3", "-12345-2"]
            ),
        )
        inclination = rng.choice([0, 63.4349, 90, 180, 999.9999, rng.uniform(0, 180)])
        rows.append(
            {
                **row,
                "tle_line2": row["tle_line2"].replace(
                    " 97.5000", f"{inclination:8.4f}", 1
                ),
            }
        )
    input_dir = write_tables(tmp_path, element_sets=rows)

    # At maximum eccentricity the perigee precesses at about 1e19 rad/min, so rounding error determines the status.
    is_unstable = pc.field("previous_gp_id").isin(
        [row["gp_id"] for row in rows if " 9999999 " in row["tle_line2"]]
    )
    near_earth = archive.tle_residuals(spark, input_dir).toArrow()
    expected = (
        run_reference_sql("tle_residuals", input_dir)
        .filter(~is_unstable)
        .select(["gp_id", "status"])
    )
    assert set(expected["status"].to_pylist()) == {-2, 0, 1, 4, 6}
    assert_same_rows(
        near_earth.filter(~is_unstable).select(["gp_id", "status"]), expected
    )
    for row in (
        near_earth.to_pylist() + archive.complete_residuals(spark, input_dir).collect()
    ):
        assert all(
            (
                math.isfinite(row[name])
                if row["status"] == Status.OK
                else row[name] is None
            )
            for name in MEASURES
        )


def test_high_orbit_prefilter_has_no_false_negatives(spark):
    orbits = [
        (motion / 10, e)
        for motion in range(5, 999, 7)
        for e in (0, 0.5, 0.8999999, 0.99, 0.999, 0.9999999)
    ]
    df = frame(
        spark,
        "element_sets",
        [element_set(0, 1, motion=motion, eccentricity=e) for motion, e in orbits],
    )
    deep_space_df = with_deep_space_flag(
        df.withColumn("elements", lines.decode()), "elements", "high"
    ).filter("high")
    assert (
        deep_space_df.count()
        and deep_space_df.filter(~lines.may_be_high_orbit()).isEmpty()
    )


def test_residual_plan_has_one_pruned_scan_one_shuffle_and_no_python_udfs(
    spark, data_dir, capsys
):
    plan = final_plan(archive.tle_residuals(spark, data_dir), capsys)
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count(" Sort ")) == (
        1,
        1,
        1,
    )
    assert "Python" not in plan and "object_name" not in plan
