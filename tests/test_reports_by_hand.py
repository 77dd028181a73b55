"""Check reports against hand-computed results on small inputs that include boundary values."""

from datetime import date

import pytest

from orbitgauge.operators import accuracy
from orbitgauge.operators.extraction import Extraction
from orbitgauge.plans import (
    archive,
    catalog,
    drag,
    refresh,
    reports,
    short_gap,
    size,
    study_runs,
)
from orbitgauge.schemas import (
    DOUBLE,
    LONG,
    PAYLOAD_CATALOG,
    RESIDUAL_HISTORY,
    TIME,
    schema_of,
    types_of,
)
from tests.samples import element_set, hours, payload
from tests.support import values, write_tables

DATASET = schema_of(
    **types_of(PAYLOAD_CATALOG) | types_of(RESIDUAL_HISTORY),
    launch_position=LONG,
    previous_epoch=TIME,
)

# A row that passes every study's filters and has no missing features.
DEFAULT_ROW = {field.name: 1 for field in DATASET if field.dataType == DOUBLE} | {
    "launch_id": "A",
    "launch_position": 0,
    "norad_cat_id": 1,
    "previous_epoch": hours(0.5),
    "status": 0,
    "name": "a",
    "shape": "Box",
    "rcs_size": "SMALL",
    "antennas": 0,
    "pannels": 0,
    "rods": 0,
    "deltat": 100,
    "bstar": 0.001,
}


@pytest.fixture
def report(spark, tmp_path, monkeypatch):
    """Return a function that runs a job on hourly copies of DEFAULT_ROW with the given columns overridden."""

    def run_report(job, tables: dict | None = None, **columns: list) -> list[tuple]:
        row_overrides = (
            dict(zip(columns, row)) for row in zip(*columns.values(), strict=True)
        )
        rows = [
            DEFAULT_ROW | {"epoch": hours(hour)} | overrides
            for hour, overrides in enumerate(row_overrides, 1)
        ]
        for row in rows:
            row |= {
                name: float(x)
                for name, x in row.items()
                if x is not None and DATASET[name].dataType == DOUBLE
            }
        df = spark.createDataFrame(rows, DATASET).coalesce(1)
        monkeypatch.setattr(Extraction, "dataset", lambda *_, **__: df)
        result = values(job(spark, write_tables(tmp_path, **tables or {})))
        return [
            tuple(round(x, 9) if isinstance(x, float) else x for x in row)
            for row in result
        ]

    return run_report


def make_request(
    request_id: int,
    launch_id: str,
    start_hour: float,
    end_hour: float,
    force: bool | None = None,
) -> dict:
    window = {"window_start": hours(start_hour), "window_end": hours(end_hour)}
    return {
        "request_id": request_id,
        "launch_id": launch_id,
        **window,
        "force_regen": force,
    }


def test_tracking_session_ends_when_gap_equals_threshold(report):
    epoch_hours = [seconds / 3600 for seconds in (0, 0, 149_999, 299_999)]
    element_sets = [element_set(gp_id, hour) for gp_id, hour in enumerate(epoch_hours)]
    assert report(archive.tracking_spells, {"element_sets": element_sets}) == [
        (1, 1, hours(0), hours(epoch_hours[2]), 2, 149_999, None),
        (1, 2, hours(epoch_hours[3]), hours(epoch_hours[3]), 1, None, 150_000),
    ]


def test_monthly_accuracy_excludes_outliers_and_failures_from_error_stats(report):
    assert report(
        lambda *_: accuracy.compute_monthly_accuracy(Extraction.dataset()),
        epoch=[hours(743.9)] * 5 + [hours(744)],
        rcs_size=[None, "UNKNOWN", None, None, None, "SMALL"],
        norad_cat_id=[1, 1, 2, 2, 2, 1],
        overallcovariance=[0, 1, 2, 4.6, 5, None],
        status=[0, 0, 0, 0, 0, 6],
    ) == [
        (date(2022, 1, 1), "UNKNOWN", 5, 2, 0, 1, 1.9, 1.5),
        (date(2022, 2, 1), "SMALL", 1, 1, 1, 0, None, None),
    ]


def test_launch_object_ids_lists_one_id_per_catalog_entry(report):
    entries = [
        payload(1, "A", 9),
        payload(2, "A", 1),
        payload(3, "A", 9),
        payload(4, "A", 0),
        payload(5, "C", 2),
    ]
    launch_list = [
        {"list_position": position, "launch_id": launch_id}
        for position, launch_id in enumerate(["A", "A ", None, "A"])
    ]
    assert report(
        catalog.launch_object_ids,
        {"space_objects": entries, "launch_list": launch_list},
    ) == [
        ("A", [1, 9, 9], 3, 3),
        ("A ", [], 0, 3),
    ]


def test_refresh_plan_reuses_window_regardless_of_time_of_day(report):
    windows = [(0, 48, True), (23, 71), (24, 48), (0, 9, True), (1, 2)]
    requests = [
        make_request(request_id, "A", *window)
        for request_id, window in enumerate(windows, 1)
    ]
    assert [
        row[-2:] for row in report(refresh.refresh_plan, {"refresh_requests": requests})
    ] == [
        ("new", 1),
        ("reused", 1),
        ("window_changed", 3),
        ("forced", 4),
        ("reused", 4),
    ]


def test_requested_histories_exclude_window_bounds_and_objects_without_data_in_window(
    report,
):
    observations = [
        (1, 24),
        (1, 30),
        (1, 30),
        (1, 48),
        (1, 72),
        (2, 1),
        (2, 500),
        (3, 30),
    ]
    tables = {
        "element_sets": [
            element_set(gp_id, hour, norad_id)
            for gp_id, (norad_id, hour) in enumerate(observations)
        ],
        "space_objects": [
            payload(norad_id, "A", norad_id) for norad_id in (1, 2, 3, 4)
        ],
        "ignored_objects": [{"norad_cat_id": 3}],
        "refresh_requests": [
            make_request(1, "A", 40, 80),
            make_request(2, "A", 0, 600),
            make_request(3, "A", 72, 96),
            make_request(4, "A", 72, 24),
        ],
    }
    assert report(refresh.requested_histories, tables) == [
        (1, "A", 3, 1, 2, hours(30), hours(48)),
        (2, "A", 3, 2, 6, hours(1), hours(500)),
        (3, "A", 3, 0, 0, None, None),
        (4, "A", 3, 0, 0, None, None),
    ]


def test_drag_and_hour_buckets_include_lower_bounds(report):
    assert report(
        drag.error_growth_by_gap,
        bstar=[0.00009, 0.0001, 0.00099, 0.001],
        deltat=[3599, 3600, 7199, 7200],
        overallcovariance=[1, 2, 8, 1],
        erroralong=[-2, 1, -7, 0],
    ) == [
        ("high", 2, 1, 1, 0, 1, 1),
        ("low", 0, 1, 1, 2, 1, 1),
        ("middle", 1, 2, 5, 5, 1, 1),
    ]


def test_least_eccentric_row_breaks_ties_by_launch_then_norad_id_then_epoch(report):
    [row] = report(
        drag.least_eccentric_row,
        eccentricity=[None, 0.1, 0.1, 0.1, 0.1, 0],
        launch_position=[0, 2, 1, 1, 1, 0],
        norad_cat_id=[1, 2, 4, 3, 3, 5],
        mass=[1, 1, 1, 1, 1, 0.1],
    )
    assert row[1:3] == (3, hours(4))


def test_user_defined_bands_have_exclusive_bounds(report):
    bounds = [("mass", 1, 3), ("mass", None, 3), ("mass", 3, 1), ("span", None, None)]
    bands = [
        dict(zip(["measure", "lower_bound", "upper_bound"], row), band_id=index)
        for index, row in enumerate(bounds)
    ]
    rows = report(
        size.band_membership,
        {"band_ranges": bands},
        mass=[1, 2, 3, None],
        overallcovariance=[1, 2, 3, 4],
    )
    assert [row[3:] for row in rows] == [
        (1, 1, 2),
        (2, 1, 1.5),
        (0, 0, None),
        (0, 0, None),
    ]


def test_error_by_size_band_interpolates_quantiles_and_skips_values_between_bands(
    report,
):
    assert report(
        size.error_by_size_band,
        volume=[0.003, 0.003, 0.0021],
        xsectavg=[0.1, 0.5, 0.05],
        overallcovariance=[1, 3, 4],
    ) == [
        ("area", "small", 1, 1, 4, 4, 1, 1, 1, 100),
        ("volume", "3u", 2, 1, 2, 2.9, 1, 1, 1, 100),
    ]


def test_subareas_overlap_and_end_at_smallest_area_band_upper_bound(report):
    rows = report(
        size.subarea_points, xsectavg=[0.0145, 0.015, 0.099999], norad_cat_id=[1, 2, 3]
    )
    assert [row[:2] + row[-2:] for row in rows] == [
        ("small1", 1, 1, 1),
        ("small2", 1, 2, 2),
        ("small2", 2, 2, 2),
    ]


def test_object_extremes_aggregates_each_column_independently(report):
    assert report(
        size.object_extremes,
        name=["a", "a", None],
        mass=[5, None, 9],
        norad_cat_id=[1, 2, 3],
        shape=["box", "Cyl", "z"],
        eccentricity=[None, None, 0],
        deltat=[9, 2, 1.5],
    ) == [("a", 2, 5, 1, 1, 2, "box", None, 2)]


def test_mean_cross_section_is_weighted_by_row_count(report):
    assert report(
        size.mean_cross_section,
        name=["a", "a", None, "b"],
        xsectavg=[1, 1, 4, 0.00009999],
    ) == [(3, 2, 2)]


def test_worst_tracked_objects_break_ties_by_norad_id_and_include_overall_mean(report):
    assert report(
        size.worst_tracked_objects,
        norad_cat_id=[4, 4, 3, 2, 1],
        overallcovariance=[4, 2, 3, 0.5, 0.5],
    ) == [
        ("A", 1, 3, 1, 3, 2),
        ("A", 2, 4, 2, 3, 2),
        ("A", 3, 1, 1, 0.5, 2),
    ]


def test_decay_rate_requires_at_least_one_day_of_history(report):
    assert report(
        size.orbit_decay_rates,
        norad_cat_id=[1, 1, 2, 2],
        epoch=[hours(1), hours(25), hours(1), hours(24.999)],
        actualx=[7002, 7000, 1, 1],
        actualy=[0] * 4,
        actualz=[0] * 4,
    ) == [(1, 2, -2, 7001, 0.001, 1)]


def test_satellite_profiles_use_first_non_null_value_in_launch_list_order(report):
    assert report(
        lambda *args: reports.satellite_profiles(*args).select(
            "name", "launch_id", "mass", "span"
        ),
        launch_id=["late", "early", "early"],
        launch_position=[9, 2, 2],
        mass=[3, None, 4],
        span=[5, None, None],
    ) == [("a", "early", 4, 5)]


def test_missing_feature_is_sole_cause_only_when_no_other_feature_is_null(report):
    rows = report(
        reports.missing_value_profile,
        mass=[None, None, 1, None],
        rcs_size=[None, "", "", ""],
        overallcovariance=[1, 1, 1, 5],
    )
    assert len(rows) == 12 and [row for row in rows if row[1]] == [
        ("mass", 2, 1, 1, 3, 1),
        ("rcs_size", 1, 1, 0, 3, 1),
    ]


def test_category_counts_apply_separate_filters_per_breakdown(report):
    assert report(
        reports.group_sizes,
        overallcovariance=[1, 1, 5, 1],
        previous_epoch=[hours(0), hours(1), hours(1), hours(1)],
        shape=["Box", "Box", "Box", None],
        name=[None, "a", "a", "a"],
    ) == [
        ("drag_shape", "Box", 2, 1, 2),
        ("inlier_shape", "Box", 2, 1, 1),
        ("ml_rcs_size", "SMALL", 3, 1, None),
    ]


def test_distinct_values_include_null_and_are_case_and_whitespace_sensitive(report):
    assert report(reports.distinct_values, name=["a", "A", "a ", None, None]) == [
        ("launch_id", 1, False),
        ("name", 4, True),
        *((name, 1, False) for name in ("norad_cat_id", "rcs_size", "shape")),
    ]


def test_satellite_cohort_is_assigned_by_max_norad_id(report):
    assert report(
        size.cohort_objects,
        name=["a", "a", None, "b"],
        norad_cat_id=[39999, 40001, 45999, 46000],
        deltat=[2, 4, 8, 9],
    ) == [("middle", 1, 1, 2, 6), ("old", 0, 1, 1, 2), ("recent", 0, 1, 0, None)]


def test_cadence_counts_only_rows_below_smallest_area_bound(report):
    assert report(
        size.cadence_vs_worst_error,
        xsectavg=[0.09, 0.09, 0.099999],
        deltat=[10, 20, 90],
        overallcovariance=[2, 1, 4],
    ) == [("a", 2, 15, 2)]


def test_study_filters_exclude_boundary_values(report):
    boundary_values = {
        "deltat": [1, 10_000, 150_000],
        "overallcovariance": [5, 10],
        "xsectavg": [0.00009999],
    }
    boundary_values |= {"bstar": [0, 0.007], "mass": [0.1], "width": [None]}
    rows = [
        DEFAULT_ROW | {name: value}
        for name, bounds in boundary_values.items()
        for value in bounds
    ]
    counts = report(
        study_runs.filter_attrition,
        **{name: [row[name] for row in rows] for name in boundary_values},
    )
    assert {
        name: [remaining for study, _, _, remaining in counts if study == name]
        for name, *_ in counts
    } == {
        "short_gap": [8, 6],
        "drag": [9, 8, 7, 6, 5],
        "size": [9, 8, 6, 5, 4, 3, 2],
    }


def test_shape_counts_use_max_shape_per_name(report):
    rows = report(
        drag.shape_counts,
        name=["a", "a", "b", None],
        shape=["Box", "Box + 1 Ant", "box", "Box"],
    )
    assert len(rows) == 10 and [row for row in rows if row[1]] == [("Box + 1 Ant", 1)]


def test_shape_prevalence_uses_first_shape_and_counts_null_name_in_total(report):
    assert report(
        reports.shape_prevalence,
        name=["a", "a", "a", "b", "c", None],
        shape=[None, "Cyl", "Box", "Box", None, "Box"],
        status=[0, 1, 1, 1, 0, 0],
    ) == [("Box", 0, 0), ("Cyl", 1, 25)]


def test_second_letter_value_level_requires_32_rows(report):
    rows = report(
        short_gap.letter_values,
        name=["a"] * 31 + ["b"] * 32,
        deltat=[*range(31), *range(32)],
    )
    assert [
        (name, *stats) for name, measure, *stats in rows if measure == "deltat"
    ] == [
        ("a", 1, 31, 7.5, 15, 22.5),
        ("b", 1, 32, 7.75, 15.5, 23.25),
        ("b", 2, 32, 3.875, 15.5, 27.125),
    ]


def test_letter_value_outliers_exclude_values_equal_to_threshold(report):
    rows = report(short_gap.letter_value_outliers, deltat=[10, 20, 30, 40, 50])
    assert [row[4:] for row in rows] == [(10, "low", 20), (50, "high", 40)]


def test_data_dictionary_samples_eleventh_row(report):
    fields = [
        ("deltat", "residual"),
        ("epoch", "residual"),
        ("mass", "unknown"),
        ("name", "physical"),
    ]
    tables = {
        "field_notes": [
            {"field_name": name, "field_group": group} for name, group in fields
        ],
        "space_objects": [
            payload(entry_id, "A", 13 - entry_id, name=f"entry {entry_id}")
            for entry_id in range(1, 13)
        ],
        "launch_list": [{"list_position": 0, "launch_id": "A"}],
    }
    rows = report(reports.data_dictionary, tables, deltat=list(range(1, 13)))
    assert [row[-2:] for row in rows] == [
        (None, 11),
        (None, None),
        (None, None),
        ("entry 2", None),
    ]
