"""Tests for raw CSV and JSON response parsing and the CSV cache format. All malformed bodies are synthetic."""

import shutil
import sys
from datetime import date, datetime

import pandas as pd
import pytest

from orbitgauge.plans import catalog, downloads
from orbitgauge.schemas import DATE, DOUBLE, INT, LONG, TEXT, TIME, schema_of
from orbitgauge.sources import catalog_json, element_csv, indexed_csv, raw_files
from orbitgauge.sources.pandas_cache import PandasCache
from tests.hostile_tables import EDGE_CASE_TEXTS
from tests.samples import download, element_set, page
from tests.support import final_plan, frame, values


def parse(spark, *rows):
    return element_csv.parse_downloads(frame(spark, "element_files", list(rows)))


def test_csv_columns_match_by_name_and_invalid_values_become_null(spark):
    body = (
        'extra,Epoch,"OBJECT_NAME",gp_id,NORAD_CAT_ID,BSTAR,DECAY_DATE\r\n'
        'x,2022-03-13T02:30:00.000001," a,""b"" ",1,5,-1.5e-4,2023-02-01\r\n'
        "\r\n"
        ',2022-01-02 03:04:05,"",2,5,NaN,2023\n'
        '"",2022-01-02,"""",3,5,1d,2023-02-30'
    )
    valid_df = element_csv.good_records(parse(spark, download(1, body)))
    assert values(
        valid_df, "gp_id", "epoch", "object_name", "bstar", "decay_date", "site"
    ) == [
        (
            1,
            datetime(2022, 3, 13, 2, 30, 0, 1),
            ' a,"b" ',
            -1.5e-4,
            date(2023, 2, 1),
            None,
        ),
        (2, datetime(2022, 1, 2, 3, 4, 5), None, None, None, None),
        (3, datetime(2022, 1, 2), '"', None, None, None),
    ]


def test_parses_csv_with_long_fields_and_many_columns(spark):
    comment = 'so ""long"", ' * 20_000
    body = (
        "x," * 500
        + "GP_ID,NORAD_CAT_ID,EPOCH,COMMENT\n"
        + "," * 500
        + f'1,5,2022-01-02,"{comment}"'
    )
    valid_df = element_csv.good_records(parse(spark, download(1, body)))
    assert values(valid_df, "comment") == [(comment.replace('""', '"'),)]


def test_invalid_records_and_downloads_are_rejected_with_reasons(spark):
    header = "GP_ID,NORAD_CAT_ID,EPOCH\n"
    parsed_df = parse(
        spark,
        download(
            1,
            header
            + "1,5,2022-01-02\n2,5\n3,5,2022-01-02,\n4,TBA,2022-01-02\n5.5,5,2022-01-02",
        ),
        download(2, header + "1,5,2022-01-02", http_status=500),
        download(3, None),
        download(4, '""'),
        download(5, "\n" + header + "1,5,2022-01-02"),
        download(6, header),
        download(7, header + " "),
    )
    assert values(element_csv.get_rejected_records(parsed_df)) == [
        (1, 3, "2,5", "field_count"),
        (1, 4, "3,5,2022-01-02,", "field_count"),
        (1, 5, "4,TBA,2022-01-02", "unreadable_key"),
        (1, 6, "5.5,5,2022-01-02", "unreadable_key"),
        (2, None, None, "http_error"),
        (3, None, None, "empty"),
        (4, None, None, "empty"),
        (5, None, None, "bad_header"),
        (6, None, None, "no_records"),
        (7, 2, " ", "field_count"),
    ]
    assert values(
        element_csv.audit_downloads(parsed_df),
        "download_id",
        "outcome",
        "good_records",
        "bad_records",
    ) == [
        (1, "partial", 1, 4),
        (2, "http_error", 0, 0),
        (3, "empty", 0, 0),
        (4, "empty", 0, 0),
        (5, "bad_header", 0, 0),
        (6, "no_records", 0, 0),
        (7, "no_records", 0, 1),
    ]


def test_record_with_unclosed_quote_is_rejected(spark):
    lines = [
        "GP_ID,EPOCH,NORAD_CAT_ID",
        '"1","2022-01-02","394',
        '"2","2022-01-02","39416"',
        '"3","2022-01-02","',
    ]
    parsed_df = parse(spark, download(1, "\n".join(lines)))
    assert values(element_csv.good_records(parsed_df), "norad_cat_id") == [(39416,)]
    assert values(
        element_csv.get_rejected_records(parsed_df), "line_number", "reason"
    ) == [(2, "open_quote"), (4, "open_quote")]


def test_only_lines_from_oversized_bodies_are_shuffled(spark, capsys):
    header = "GP_ID,NORAD_CAT_ID,EPOCH,COMMENT"
    record = "\n1,5,2022-01-02," + "x" * 1000
    valid_df = element_csv.good_records(
        parse(spark, download(1, header + record), download(2, header + record * 2000))
    )
    assert values(valid_df.groupBy("download_id").count()) == [(1, 1), (2, 2000)]
    unshuffled_plan, shuffled_plan = final_plan(valid_df.select("gp_id"), capsys).split(
        "Exchange hashpartitioning"
    )
    assert (
        "Union" in unshuffled_plan
        and "octet_length" in unshuffled_plan
        and "octet_length" in shuffled_plan
    )


def test_json_response_must_be_a_complete_object_with_a_data_array(spark):
    reasons = {
        '\n{"data": []} ': None,
        '{"data": [{"attributes": {"satno": 1}}], "me': "malformed",
        '{"data": []} trailing': "malformed",
        '{"data": []}}': "malformed",
        '{"data": []}, {"data": []}': "malformed",
        '{"data":[{"attributes":{"satno":1}}]}], "x":[1': "malformed",
        '[{"data": []}]': "malformed",
        "{'data': []}": "malformed",
        '{"data": {"attributes": {}}}': "malformed",
        '{"Data": []}': "no_data",
        '{"data": null}': "no_data",
        " ": "empty",
        None: "empty",
    }
    responses_df = catalog_json.parse_responses(
        frame(spark, "catalog_pages", [page(0, "A", body) for body in reasons])
    )
    assert dict(values(responses_df, "body", "reason")) == reasons
    assert catalog_json.flatten_objects(responses_df).isEmpty()


def test_json_type_mismatch_nulls_only_the_affected_value(spark):
    body = r"""{"data": [
        {"attributes": {"mass": "1.5", "satno": 7, "name": "é\n", "width": 2, "XSECTAVG": 3, "span": [1]}},
        null, 5, {"attributes": {"mass": true, "satno": 8}}]}"""
    responses_df = catalog_json.parse_responses(
        frame(spark, "catalog_pages", [page(0, "A", body)])
    )
    objects_df = catalog_json.flatten_objects(responses_df)
    assert values(
        objects_df, "position", "satno", "name", "mass", "width", "xsectavg", "span"
    ) == [
        (0, 7, "é\n", None, 2.0, None, None),
        (1, *[None] * 6),
        (2, *[None] * 6),
        (3, 8, *[None] * 5),
    ]


def test_reads_response_bodies_from_directories(spark, tmp_path):
    launch_dir = tmp_path / "2022-001"
    launch_dir.mkdir()
    (launch_dir / "17.csv").write_text(
        download(0, [element_set(1, 1), element_set(2, 2)])["body"]
    )
    (launch_dir / "other.csv").write_text("EPOCH,NORAD_CAT_ID,GP_ID\n2022-01-05,9,3\n")
    for number in (1, 2):
        (launch_dir / f"page-{number}.json").write_text(
            page(0, "", [{"satno": number}], total_pages=2)["body"]
        )

    assert values(
        downloads.scan_element_files(spark, "", csv_folder=tmp_path), "gp_id"
    ) == [(1,), (2,), (3,)]
    residuals_df = downloads.download_residuals(spark, "", csv_folder=tmp_path)
    assert values(residuals_df, "launch_id", "status") == [("2022-001", 0)]
    catalog_df = catalog.catalog_ingest(spark, "", json_folder=tmp_path)
    assert values(catalog_df, "launch_id", "satno") == [
        ("2022-001", 1),
        ("2022-001", 2),
    ]


def test_same_filename_under_different_launches_gives_separate_downloads(
    spark, tmp_path
):
    for launch_id in ("2022-001", "2022-002"):
        (tmp_path / "first" / launch_id).mkdir(parents=True)
        body = download(0, [element_set(step, step, 39416) for step in (1, 2, 3)])[
            "body"
        ]
        (tmp_path / "first" / launch_id / "39416.csv").write_text(body)
    residuals_df = downloads.download_residuals(
        spark, "", csv_folder=tmp_path / "first"
    )
    assert values(residuals_df.groupBy("launch_id").count()) == [
        ("2022-001", 2),
        ("2022-002", 2),
    ]

    dirs = (
        tmp_path / "first",
        shutil.copytree(tmp_path / "first", tmp_path / "a deeper" / "copy"),
    )
    original, copy = (
        values(raw_files.read_element_files(spark, path), "download_id", "norad_cat_id")
        for path in dirs
    )
    assert original == copy and original[0][1] == 39416


def test_line_based_read_of_large_files_matches_whole_file_read(
    spark, tmp_path, monkeypatch, request
):
    header = "GP_ID,NORAD_CAT_ID,EPOCH"
    records = [
        f"{step},5,2022-01-02" if step % 7 else f"{step},cut" for step in range(1, 60)
    ]
    files = {
        1: "\n".join([header, *records]),
        2: "\r\n".join(
            [f"\ufeff{header}", *[""] * 12, *records[:9], *[""] * 12, *records[9:], ""]
        ),
        3: "\n".join(["no,such,columns", *records]),
        4: header + "\r\n" * 30,
        5: header,
        6: '""',
    }
    (tmp_path / "2022-001").mkdir()
    for norad_id, body in files.items():
        (tmp_path / "2022-001" / f"{norad_id}.csv").write_bytes(body.encode())
    whole_file_rows = values(
        element_csv.parse_downloads(raw_files.read_element_files(spark, tmp_path))
    )

    monkeypatch.setattr(raw_files, "MAX_WHOLE_FILE_BYTES", 10)
    monkeypatch.setattr(raw_files, "LINES_PER_PART", 5)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.maxPartitionBytes"))
    parts_df = raw_files.read_element_files(spark, tmp_path)
    assert max(body.count("\n") for (body,) in values(parts_df, "body")) == 6
    parsed_df = element_csv.parse_downloads(parts_df)
    assert values(parsed_df) == whole_file_rows
    assert values(
        element_csv.audit_downloads(parsed_df),
        "norad_cat_id",
        "outcome",
        "good_records",
        "bad_records",
    ) == [
        (1, "partial", 51, 8),
        (2, "partial", 51, 8),
        (3, "bad_header", 0, 0),
        (4, "no_records", 0, 0),
        (5, "no_records", 0, 0),
        (6, "empty", 0, 0),
    ]


def test_cache_format_round_trip_is_lossless(spark, tmp_path):
    schema = schema_of(id=LONG, text=TEXT, number=DOUBLE, moment=TIME, day=DATE)
    texts = [
        *EDGE_CASE_TEXTS,
        "\r",
        "\n",
        "a\0b",
        "null",
        "NaN",
        '""',
        "x" * 100_000,
        None,
    ]
    numbers = [0.1 + 0.2, 5e-324, sys.float_info.max, -0.0, float("-inf"), None]
    timestamp = datetime(2022, 3, 13, 2, 30, 0, 1)
    rows = [
        (2**62 + i, text, numbers[i % len(numbers)], timestamp, timestamp.date())
        for i, text in enumerate(texts)
    ]
    rows.insert(0, (None,) * 5)
    indexed_csv.write(spark.createDataFrame(rows, schema), str(tmp_path / "cache"))
    assert (
        values(
            indexed_csv.read(spark, [str(tmp_path / "cache")], schema), *schema.names
        )
        == rows
    )

    pandas_df = pd.concat(
        pd.read_csv(path, index_col=0, dtype=str)
        for path in (tmp_path / "cache").glob("*.csv")
    )
    assert list(pandas_df.columns) == schema.names and len(pandas_df) == len(rows)


def test_cache_files_written_by_pandas_align_by_column_name(spark, tmp_path):
    pd.DataFrame({"satno": [1, None], "xSectAvg": [0.5, None], "extra": "x"}).to_csv(
        tmp_path / "a.csv"
    )
    pd.DataFrame({"NAME": ['a "b", c'], "XSECTAVG": [2], "satno": [3]}).to_csv(
        tmp_path / "b.csv"
    )
    schema = schema_of(satno=INT, name=TEXT, xsectavg=DOUBLE)
    assert values(indexed_csv.read(spark, [str(tmp_path)], schema), *schema.names) == [
        (None, None, None),
        (1, None, 0.5),
        (3, 'a "b", c', 2.0),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_wide_cache_file_preserves_last_column_with_lf_or_crlf(
    spark, tmp_path, line_end
):
    schema = schema_of(satno=INT, moment=TIME, day=DATE, name=TEXT, volume=DOUBLE)
    ts = datetime(2022, 1, 2, 3, 4, 5, 678912)
    rows = [
        (None,) * 5,
        (7, ts, ts.date(), "plain", 0.25),
        (8, ts, ts.date(), "two\r\nlines, ", 1.0),
    ]
    known = pd.DataFrame(rows, columns=schema.names)
    extra = pd.DataFrame(0, range(3), [f"x{n}" for n in range(100)])
    for last_column in schema.names:
        wide = pd.concat(
            [extra, known.drop(columns=last_column), known[last_column]], axis=1
        )
        wide.to_csv(tmp_path / f"{last_column}.csv", lineterminator=line_end)
    result_df = indexed_csv.read(spark, [str(tmp_path)], schema)
    assert values(result_df, *schema.names) == [row for row in rows for _ in schema]


def test_read_listed_matches_csv_reader(spark, tmp_path, monkeypatch):
    # Synthetic file contents, including malformed quoting and invalid UTF-8.
    bodies = {
        "plain": b",satno,name\n0,1,a\n\n1,2,\n2,3\n3,4, b ,extra\n  \n4,5,back\\",
        "crlf": b',name,satno\r\n0,"a,""b""\r\nc",1\r\n\r\n1,"",2\r\n2,"""",3\r\n3,a\rb,\r\n4,"a\\""",5\r\n',
        "quoted last": b'"","satno",name\r\n"0","1"," x\n"\r\n1,"2",y\r\n',
        "stray [quote] {1} 5%": b',satno,name\n0,1,a"b\n1,2,"c"d\n2,3,e\n',
        "mark": b"\xef\xbb\xbf,satno,name\n0,1,a\n",
        "latin": b",satno,name\n0,1,caf\xe9\n",
        "large": b",satno,name\n"
        + b"".join(b'%d,%d,"x\ny"\n' % (row, row) for row in range(50)),
        "blank": b"\n",
    }
    for name, body in bodies.items():
        (tmp_path / f"{name}.csv").write_bytes(body)
    monkeypatch.setattr(indexed_csv, "MAX_WHOLE_FILE_BYTES", 200)
    schema = schema_of(satno=INT, name=TEXT)
    listed_df = indexed_csv.read_listed(
        indexed_csv.list_files(spark, str(tmp_path)), schema
    )
    csv_df = indexed_csv.read(spark, [str(tmp_path)], schema)
    actual, expected = (
        df.sort("source_file", "line_order").drop("line_order").collect()
        for df in (listed_df, csv_df)
    )
    assert actual == expected and len(actual) > 60


def test_cache_directory_is_listed_once(spark, tmp_path, monkeypatch):
    for name, body in {
        "catalog/2013-066.csv": ",satno\n0,7\n",
        "2013-066/7.csv": ",NORAD_CAT_ID\n0,7\n",
    }.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(body)
    reader_cls, listed_paths = type(spark.read), []

    def spy_on(method):
        return lambda self, path, *args, **kwargs: listed_paths.append(path) or method(
            self, path, *args, **kwargs
        )

    for name in ("load", "text", "csv"):
        monkeypatch.setattr(reader_cls, name, spy_on(getattr(reader_cls, name)))
    cache = PandasCache(spark, tmp_path)
    assert cache.files().count() == 2
    assert values(cache.residuals(), "launch_id", "norad_cat_id") == [("2013-066", 7)]
    assert values(cache.payloads(), "launch_id", "satno") == [("2013-066", 7)]
    assert listed_paths == [str(tmp_path)]
