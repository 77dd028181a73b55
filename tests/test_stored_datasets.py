"""Tests for datasets and studies built from precomputed residuals. All malformed inputs are synthetic."""

import pandas as pd
import pytest

from orbitgauge.operators.extraction import DATASET_COLUMNS
from orbitgauge.plans import catalog, datasets, downloads, refresh, size
from orbitgauge.sources.store import Store
from tests.samples import download, element_set, hours, page, payload
from tests.support import run_reference_sql, read_rows, values, write_tables


def test_studies_read_refreshed_store_and_report_coverage_gaps(spark, tmp_path):
    windows = {"A": (-24 * 365 * 7, 24 * 400), "B": (-48, 48)}
    input_dir = write_tables(
        tmp_path,
        element_sets=[
            element_set(
                10 * norad_id + step,
                (step - 1) / 100,
                norad_id,
                object_id=f"piece {norad_id}",
            )
            for norad_id in (1, 2)
            for step in range(4)
        ],
        space_objects=[payload(1, "A", 1, "piece 1"), payload(2, "B", 2, "piece 2")],
        refresh_requests=[
            {
                "request_id": index,
                "launch_id": launch_id,
                "window_start": hours(start),
                "window_end": hours(end),
            }
            for index, (launch_id, (start, end)) in enumerate(windows.items())
        ],
    )
    refresh.refresh_incremental(spark, input_dir, tmp_path / "residuals", runs=1)
    options = {
        "residual_dir": tmp_path / "residuals",
        "launches": ["A", "B", "C"],
        "ignored": [2],
    }
    studies_df = datasets.stored_studies(
        spark, "no tables are read", tmp_path / "out", **options
    )
    # The preceding pair starts exactly at midnight, so it falls outside the study year.
    assert values(studies_df, "study", "norad_cat_id", "epoch") == [
        ("short_gap", 1, hours(0.02))
    ]
    gaps_df = Store(spark, tmp_path / "out").read(datasets.GAPS)
    assert values(gaps_df, "launch_id", "reason") == [
        ("B", "narrow_window"),
        ("C", "not_stored"),
    ]


def make_history_download(
    download_id: int, norad_id: int, designators: list[str]
) -> dict:
    rows = (
        element_set(step, download_id + step, norad_id)
        for step in range(len(designators))
    )
    columns = ["gp_id", "norad_cat_id", "epoch", "tle_line1", "tle_line2"]
    lines = (
        ",".join([*(str(row[name]) for name in columns), cospar_id])
        for row, cospar_id in zip(rows, designators)
    )
    return download(
        download_id,
        "\n".join([",".join([*columns, "object_id"]), *lines]),
        launch_id="another",
    )


def test_builds_stored_dataset_from_raw_responses(spark, tmp_path):
    def make_catalog_entries(*pairs):
        return [
            {"satno": norad_id, "cosparId": cospar_id} for norad_id, cospar_id in pairs
        ]

    input_dir = write_tables(
        tmp_path,
        catalog_pages=[
            page(1, "Z", make_catalog_entries((1, "Z1"), (4, "Z4"))),
            page(
                2,
                "B",
                make_catalog_entries((1, "B1"), (2, "B2"), (3, "B2")),
                fetch_id=2,
            ),
            page(3, "C", "cut", fetch_id=3),
        ],
        element_files=[
            make_history_download(10, 1, ["B1"] * 3),
            make_history_download(20, 1, ["B1", "B1", "B2", "Z1", ""]),
            download(30, None),
            make_history_download(40, 3, ["B2"] * 2),
        ],
        ignored_objects=[{"norad_cat_id": 3}, {}],
    )
    store = Store(spark, tmp_path / "out")
    for _ in range(2):
        dataset_df = datasets.download_dataset(spark, input_dir, store.path)
        assert values(
            dataset_df, "epoch", "launch_id", "download_id", "norad_cat_id", "satno"
        ) == [
            (hours(21), "B", 20, 1, 1),
            (hours(22), "B", 20, 1, 3),
        ]
    assert set(DATASET_COLUMNS) <= set(
        store.read(datasets.DATASET, launch_id="B", norad_cat_id=1).columns
    )
    assert values(store.read(datasets.GAPS), "reason", "launch_id", "norad_cat_id") == [
        ("no_complete_fetch", "C", None),
        ("no_rows", "B", 2),
        ("no_rows", "Z", 4),
    ]
    assert values(store.read(catalog.REJECTED_RESPONSES), "page_id", "reason") == [
        (3, "malformed")
    ]
    assert values(store.read(downloads.REJECTED_RECORDS), "download_id", "reason") == [
        (30, "empty")
    ]


def test_dataset_from_sample_responses_matches_pandas_join(spark, data_dir, tmp_path):
    df = datasets.download_dataset(spark, data_dir, tmp_path)
    residuals = (
        Store(spark, tmp_path)
        .read(downloads.DOWNLOAD_RESIDUALS)
        .drop("launch_id")
        .toArrow()
        .to_pandas()
    )
    residuals = residuals[
        residuals.download_id
        == residuals.groupby("norad_cat_id").download_id.transform("max")
    ]
    entries = (
        run_reference_sql("catalog_ingest", data_dir)
        .to_pandas()
        .sort_values(["fetch_id", "launch_id", "satno"])
    )
    launch_ids = entries.groupby("satno").launch_id.last()
    ignored = {row["norad_cat_id"] for row in read_rows(data_dir, "ignored_objects")}
    filtered = residuals.assign(launch_id=residuals.norad_cat_id.map(launch_ids))[
        ~residuals.norad_cat_id.isin(ignored)
    ]
    deduplicated = entries.dropna(subset="cosparid").drop_duplicates(
        ["launch_id", "cosparid"], keep="last"
    )
    expected = filtered.merge(
        deduplicated,
        left_on=["launch_id", "object_id"],
        right_on=["launch_id", "cosparid"],
    )
    columns = [
        "norad_cat_id",
        "epoch",
        "launch_id",
        "fetch_id",
        "satno",
        "download_id",
        "status",
    ]
    assert len(expected) and values(df, *columns) == sorted(
        expected[columns].itertuples(index=False, name=None)
    )


def test_imports_pandas_cache_without_modifying_source_files(spark, tmp_path):
    cache_dir = tmp_path / "cache"
    files = {
        "2013-066/7.csv": {
            "NORAD_CAT_ID": 7,
            "EPOCH": [hours(1), hours(2)],
            "errorX": [0.25, None],
            "OBJECT_ID": "A",
        },
        "2013-066/8.csv": {
            "object_id": "A",
            "Epoch": ["2022-01-03T00:00:00.000001", "cut"],
            "norad_cat_id": 8,
        },
        "catalog/2013-066.csv": {
            "satno": [7, 9, 8],
            "cosparId": ["A", "B", "A"],
            "name": ["x", "y", ' a,"b"\r\nc'],
        },
    }
    for name, columns in files.items():
        (cache_dir / name).parent.mkdir(parents=True, exist_ok=True)
        pd.DataFrame(columns).to_csv(
            cache_dir / name, lineterminator="\n" if "8" in name else "\r\n"
        )
    (cache_dir / "2013-066" / "5.csv").write_text("<html>an error page</html>")
    original_contents = {path: path.read_bytes() for path in cache_dir.rglob("*.*")}

    df = datasets.import_cache(
        spark,
        "",
        cache_dir,
        tmp_path / "out",
        launches=["2013-066", "2014-001"],
        ignored=[],
    )
    assert df.columns == list(DATASET_COLUMNS)
    assert values(df, "norad_cat_id", "epoch", "errorx", "status", "name") == [
        (7, hours(1), 0.25, 0, ' a,"b"\r\nc'),
        (7, hours(2), None, None, ' a,"b"\r\nc'),
        (8, hours(48).replace(microsecond=1), None, None, ' a,"b"\r\nc'),
    ]
    assert values(
        Store(spark, tmp_path / "out").read(datasets.GAPS),
        "reason",
        "launch_id",
        "norad_cat_id",
    ) == [
        ("no_catalog_file", "2014-001", None),
        ("no_history_file", "2013-066", 9),
        ("unreadable_file", "2013-066", 5),
        ("unreadable_file", "2013-066", 8),
    ]
    assert {
        path: path.read_bytes() for path in cache_dir.rglob("*.*")
    } == original_contents
