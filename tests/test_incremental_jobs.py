"""Tests for incremental jobs: idempotent reruns, forced refreshes and recovery from interruptions."""

import pyarrow as pa
import pytest

from orbitgauge.functions.times import is_late
from orbitgauge.operators.catalog import get_launch_members
from orbitgauge.operators.requests import normalise_requests, compute_window_residuals
from orbitgauge.plans import catalog, downloads, extraction, refresh
from orbitgauge.schemas import ELEMENT_SETS
from orbitgauge.sources.catalog_json import parse_responses
from orbitgauge.sources.store import Store
from orbitgauge.sources.tables import read_table
from tests.samples import download, element_set, hours, page, payload
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    final_plan,
    frame,
    read_rows,
    values,
    write_tables,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


def answers(spark, *pages):
    return parse_responses(frame(spark, "catalog_pages", list(pages)))


def make_request(request_id, launch_id, start_day, end_day, force=None):
    window = {
        "window_start": hours(24 * start_day + 5),
        "window_end": hours(24 * end_day + 5),
    }
    return {
        "request_id": request_id,
        "launch_id": launch_id,
        **window,
        "force_regen": force,
    }


def test_residuals_are_computed_independently_per_download(spark, data_dir):
    requests = {row["download_id"]: row for row in read_rows(data_dir, "element_files")}
    tiebreak_order = [("gp_id", "ascending"), ("line_number", "ascending")]
    records = run_reference_sql("download_records", data_dir).sort_by(tiebreak_order)
    history_ids, element_sets = {}, []
    for gp_id, record in enumerate(records.to_pylist()):
        request = requests[record["download_id"]]
        if (
            f"{request['window_start']} 00:00:00"
            < str(record["epoch"])
            < str(request["window_end"])
        ):
            history_id = history_ids.setdefault(
                (record["download_id"], record["norad_cat_id"]), len(history_ids)
            )
            element_sets.append({**record, "gp_id": gp_id, "norad_cat_id": history_id})
    archive = pa.Table.from_pylist(element_sets, records.schema).select(
        ELEMENT_SETS.names
    )
    expected = run_reference_sql(
        "tle_residuals", data_dir, {"element_sets": archive}
    ).drop(["gp_id", "previous_gp_id"])
    original_keys = [
        list(history_ids)[history_id]
        for history_id in expected["norad_cat_id"].to_pylist()
    ]
    expected = expected.drop(["norad_cat_id"])
    for name, column in zip(["download_id", "norad_cat_id"], zip(*original_keys)):
        expected = expected.append_column(name, pa.array(column))
    assert expected.num_rows
    assert_same_rows(
        downloads.download_residuals(spark, data_dir).select(expected.column_names),
        expected,
    )


def test_stored_downloads_are_skipped_unless_forced(spark, store):
    two_sets, three_sets = (
        [element_set(step, step) for step in range(1, end)] for end in (3, 4)
    )
    first_batch = [
        download(1, two_sets),
        download(2, None),
        download(3, two_sets[:1]),
        download(4, [element_set(9, -5)]),
    ]
    downloads.store_download_residuals(
        store, frame(spark, "element_files", first_batch)
    )
    assert values(
        store.read(downloads.DOWNLOADS), "download_id", "pairs", "reason"
    ) == [
        (1, 1, None),
        (2, 0, "empty"),
        (3, 0, "single_epoch"),
        (4, 0, "outside_window"),
    ]

    second_batch_df = frame(
        spark,
        "element_files",
        [download(1, None), download(3, three_sets), download(5, two_sets)],
    )
    downloads.store_download_residuals(store, second_batch_df)
    assert values(store.read(downloads.DOWNLOAD_RESIDUALS), "download_id") == [
        (1,),
        (5,),
    ]
    downloads.store_download_residuals(store, second_batch_df, force=True)
    assert values(
        store.read(downloads.DOWNLOAD_RESIDUALS, launch_id="A"), "download_id"
    ) == [(3,), (3,), (5,)]
    assert values(store.read(downloads.EMPTY_DOWNLOAD_COUNTS)) == [
        ("empty", 2),
        ("outside_window", 1),
    ]


def test_archive_merge_recovers_from_interruption_and_is_idempotent(
    spark, store, tmp_path, stop_at_commit
):
    archived = [element_set(1, 1, object_name="old", rcs_size="SMALL")] * 2 + [
        element_set(2, 2, object_name="same")
    ]
    files = [
        download(
            2,
            [
                *(element_set(1, 50, object_name=name) for name in ("first", "last")),
                element_set(3, 3),
            ],
        ),
        download(1, [element_set(1, 1, object_name="stale"), element_set(2, 2)]),
        download(3, "GP_ID,NORAD_CAT_ID,EPOCH\n4,1"),
    ]
    input_dir = write_tables(tmp_path, element_sets=archived, element_files=files)
    stop_at_commit(2)
    with pytest.raises(InterruptedError):
        downloads.element_history_merge(spark, input_dir, store.path)
    merged_df = downloads.element_history_merge(spark, input_dir, store.path)
    assert values(merged_df, "gp_id", "action") == [
        (1, "updated"),
        (2, "unchanged"),
        (3, "inserted"),
    ]
    assert (
        values(downloads.element_history_merge(spark, input_dir, store.path), "action")
        == [("unchanged",)] * 3
    )
    assert values(
        store.read(downloads.ARCHIVE), "gp_id", "epoch", "object_name", "rcs_size"
    ) == [
        (1, hours(1), "last", "SMALL"),
        (2, hours(2), "same", None),
        (3, hours(3), None, None),
    ]
    assert values(store.read(downloads.REJECTED_RECORDS)) == [
        (3, 2, "4,1", "field_count")
    ]


def test_catalog_ingest_stores_complete_launches_once_unless_forced(spark, store):
    first_page = page(2, "B", [{"satno": 5}], total_pages=2)
    first_batch = answers(
        spark, page(1, "A", [{"satno": 2}, {"satno": 1}]), first_page, page(3, "C", [])
    )
    catalog.store_fetched_launches(store, first_batch)
    assert values(store.read(catalog.LAUNCH_NUMBERS)) == [("A", [1, 2]), ("C", [])]
    assert values(store.read(catalog.INCOMPLETE_LAUNCHES)) == [("B",)]

    second_page = page(5, "B", [{"satno": 6}], total_pages=2, page_number=2)
    second_batch = answers(
        spark, page(4, "A", [{"satno": 3}], fetch_id=2), first_page, second_page
    )
    catalog.store_fetched_launches(store, second_batch)
    assert values(store.read(catalog.CATALOG), "satno") == [(1,), (2,), (5,), (6,)]
    assert store.read(catalog.INCOMPLETE_LAUNCHES).isEmpty()
    catalog.store_fetched_launches(store, second_batch, force=True)
    assert values(store.read(catalog.CATALOG), "satno") == [(3,), (5,), (6,)]


def test_catalog_upsert_stores_all_non_deleted_rows(
    spark, store, data_dir, stop_at_commit
):
    stop_at_commit(2)
    with pytest.raises(InterruptedError):
        catalog.catalog_upsert(spark, data_dir, store.path)
    changes_df = catalog.catalog_upsert(spark, data_dir, store.path)
    assert_same_rows(changes_df, run_reference_sql("catalog_upsert", data_dir))
    stored_df = store.read(catalog.CATALOG)
    assert_same_rows(
        stored_df.select(changes_df.columns[:-1]),
        changes_df.filter("action != 'deleted'").drop("action"),
    )

    rerun_df = catalog.catalog_upsert(spark, data_dir, store.path)
    assert values(rerun_df.select("action").distinct()) == [("kept",), ("unchanged",)]
    assert sorted(store.read(catalog.CATALOG).inputFiles()) == sorted(
        stored_df.inputFiles()
    )


def test_merge_maintains_launch_numbers_table_only_after_ingest_creates_it(
    spark, store, tmp_path
):
    input_dir = write_tables(
        tmp_path,
        space_objects=[payload(1, "A", 1), payload(2, "B", 2)],
        catalog_pages=[page(1, "B", [{"satno": 4}, {"satno": 3}])],
    )
    catalog.catalog_upsert(spark, input_dir, store.path)
    assert not store.has(catalog.LAUNCH_NUMBERS)

    catalog.store_fetched_launches(
        store, answers(spark, page(2, "A", []), page(3, "C", [{"satno": 5}]))
    )
    catalog.merge_fetched_launches(store, answers(spark, page(4, "C", [])))
    assert values(store.read(catalog.LAUNCH_NUMBERS)) == [
        ("A", [1]),
        ("B", [3, 4]),
        ("C", []),
    ]
    assert values(store.read(catalog.CATALOG), "satno") == [(1,), (3,), (4,)]


def test_skewed_launch_is_salted_when_launches_cannot_be_broadcast(
    spark, store, tmp_path, no_broadcast, tiny_slices, capsys
):
    input_dir = write_tables(
        tmp_path,
        space_objects=[
            payload(satno, "ABC"[max(satno - 28, 0)], satno) for satno in range(1, 31)
        ],
        catalog_pages=[page(1, "A", [{"satno": satno} for satno in range(31, 51)])],
    )
    payloads_df = catalog.payload_catalog(spark, input_dir, launches=["A", "B", "A"])
    assert "_salt" in final_plan(payloads_df, capsys)
    assert values(payloads_df, "satno") == [(satno,) for satno in range(1, 30)]

    catalog.catalog_upsert(spark, input_dir, store.path)
    assert values(store.read(catalog.CATALOG), "satno") == [
        (satno,) for satno in range(29, 51)
    ]


def test_extraction_rerun_overwrites_only_requested_launches(spark, store, tmp_path):
    input_dir = write_tables(
        tmp_path,
        element_sets=[
            element_set(10 * norad_id + day, 24 * day + 1, norad_id)
            for norad_id in (1, 2, 3)
            for day in range(4)
        ],
        space_objects=[payload(1, "A", 1), payload(2, "B", 2), payload(3, "B", 3)],
        ignored_objects=[{"norad_cat_id": 3}],
    )
    extraction.launch_residuals(spark, input_dir, store.path, launches=["A", "B", "A"])
    stored_df = extraction.launch_residuals(
        spark, input_dir, store.path, launches=["A"], end="2022-01-03 23:00:00"
    )
    assert values(stored_df.groupBy("launch_id", "norad_cat_id").count()) == [
        ("A", 1, 1),
        ("B", 2, 3),
    ]
    assert values(store.read(extraction.PAYLOADS), "satno") == [(1,), (2,), (3,)]
    assert [row.epoch for row in extraction.read_object(store, 2).collect()] == [
        hours(25),
        hours(49),
        hours(73),
    ]
    assert extraction.read_launch(store, "A").count() == 1


def test_only_new_forced_or_changed_requests_are_computed(spark, store, stop_at_commit):
    daily_sets = [
        element_set(10 * norad_id + day, 24 * day + 1, norad_id)
        for norad_id in (1, 2)
        for day in range(6)
    ]
    element_sets_df = frame(spark, "element_sets", daily_sets)
    objects_df = frame(
        spark,
        "space_objects",
        [payload(1, "A", 1), payload(2, "B", 2), payload(3, "B", 1)],
    )
    ignored_df = frame(spark, "ignored_objects", [])
    request_log = []

    def submit(*requests):
        request_log.extend(requests)
        num_computed = refresh.process_requests(
            store,
            frame(spark, "refresh_requests", request_log),
            element_sets_df,
            objects_df,
            ignored_df,
        )
        return num_computed, dict(
            store.read(refresh.REQUESTED_RESIDUALS)
            .groupBy("launch_id")
            .count()
            .collect()
        )

    assert submit(
        make_request(1, "A", 0, 3),
        make_request(2, "B", 2, 6, force=True),
        make_request(3, "?", 0, 6),
    ) == (3, {"A": 2, "B": 6})
    assert submit(make_request(4, "A", 0, 6), make_request(5, "A", 0, 3)) == (
        0,
        {"A": 2, "B": 6},
    )
    stop_at_commit()
    with pytest.raises(InterruptedError):
        submit(make_request(6, "A", 0, 3, force=True), make_request(7, "B", 6, 2))
    assert submit() == (2, {"A": 2})
    assert submit() == (0, {"A": 2})


def test_request_window_predicates_are_pushed_down(spark, data_dir, capsys):
    members_df = get_launch_members(
        *(
            read_table(spark, data_dir, name)
            for name in ("space_objects", "ignored_objects")
        )
    )
    windows_df = normalise_requests(
        frame(
            spark,
            "refresh_requests",
            [make_request(1, members_df.first().launch_id, 31, 300)],
        )
    )
    element_sets_df = read_table(spark, data_dir, "element_sets")
    plan = final_plan(
        compute_window_residuals(element_sets_df, members_df, windows_df).select(
            "status"
        ),
        capsys,
        "formatted",
    )
    assert (
        "GreaterThan(epoch,2022-02-01" in plan and "LessThan(epoch,2022-10-28" in plan
    )


@pytest.mark.parametrize("folder", ["data_dir", "hostile_data_dir"])
def test_late_data_repair_matches_full_rebuild(spark, store, request, folder):
    folder = request.getfixturevalue(folder)
    on_time_sets = (
        read_table(spark, folder, "element_sets").filter(~is_late()).toArrow()
    )
    rebuilt_residuals = run_reference_sql("tle_residuals", folder)
    on_time_pairs = {
        (row["norad_cat_id"], row["epoch"]): (row["gp_id"], row["previous_gp_id"])
        for row in run_reference_sql(
            "set_pairs", folder, {"element_sets": on_time_sets}
        ).to_pylist()
    }
    expected = [
        {**row, "action": "inserted" if existing_pair is None else "updated"}
        for row in rebuilt_residuals.to_pylist()
        if (existing_pair := on_time_pairs.get((row["norad_cat_id"], row["epoch"])))
        != (row["gp_id"], row["previous_gp_id"])
    ]
    assert {row["action"] for row in expected} == {"inserted", "updated"}
    assert_same_rows(
        refresh.late_element_repair(spark, folder, store.path),
        pa.Table.from_pylist(expected),
    )
    assert refresh.late_element_repair(spark, folder, store.path).isEmpty()
    assert_same_rows(store.read(refresh.SCORED_PAIRS), rebuilt_residuals)
