"""Streams end in the batch result, whatever the order, the batching and the stops."""

import random
import shutil

import pytest
from pyspark.errors import StreamingQueryException

from orbitgauge.sources.store import Store
from orbitgauge.streaming import jobs, sink, updates
from tests.samples import element_set, hours
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    frame,
    read_rows,
    values,
    write_rows,
)

FEEDS = [
    (jobs.stream_file_ingest, "element_files"),
    (jobs.stream_dedup_epochs, "element_sets"),
    (jobs.stream_latest_elements, "element_sets"),
    (jobs.stream_residuals, "element_sets"),
    (jobs.stream_daily_tracking, "element_sets"),
]


@pytest.mark.parametrize("job, table", FEEDS)
def test_shuffled_batches_with_stops(
    spark, hostile_data_dir, tmp_path, monkeypatch, stop_at_commit, job, table
):
    folder = tmp_path / "data"
    out_dir = tmp_path / "out"
    shutil.copytree(
        hostile_data_dir, folder, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    rows = read_rows(hostile_data_dir, table)
    random.Random(5).shuffle(rows)
    batches = [rows[: len(rows) // 2], rows[len(rows) // 2 : -20], rows[-20:]]
    monkeypatch.setattr(sink, "COMPACT_EVERY", 2)

    def land(number):
        write_rows(
            folder / f"{table}.parquet" / f"{number}.parquet", table, batches[number]
        )

    land(0)
    land(1)
    stop_at_commit(2)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job(spark, str(folder), out_dir, files_per_batch=1)

    # This stop hits the compaction: the store has the batch, but Spark will replay it.
    stop_at_commit(2)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job(spark, str(folder), out_dir, files_per_batch=1)

    land(2)
    monkeypatch.setattr(sink, "COMPACT_EVERY", 3)
    assert_same_rows(
        job(spark, str(folder), out_dir),
        run_reference_sql(job.__name__, hostile_data_dir),
    )


def test_a_batch_of_one_object_opens_only_its_shard(spark, tmp_path):
    def arrive(*sets):
        store.commit(
            updates.score_arrivals(store, frame(spark, "element_sets", list(sets)))
        )

    store = Store(spark, tmp_path)
    arrive(
        *(
            element_set(1000 * number + hour, hour, number)
            for number in range(1, 30)
            for hour in (1, 100, 300)
        )
    )
    own = {
        path.split("/")[-2]
        for path in store.read(updates.PAIRED_SETS, norad_cat_id=1).inputFiles()
    }
    ruined = [
        path
        for path in tmp_path.glob("*/*/shard=*/part-*")
        if path.parent.name not in own
    ]
    for path in ruined:
        path.write_text("ruined by the test")
    arrive(element_set(1400, 400))
    arrive(element_set(1200, 200))
    assert ruined and values(
        store.read(updates.STREAMED_PAIRS, norad_cat_id=1), "epoch", "previous_gp_id"
    ) == [
        (hours(100), 1001),
        (hours(200), 1100),
        (hours(300), 1200),
        (hours(400), 1300),
    ]


def test_refused_downloads_and_bad_records_are_quarantined(spark, data_dir, tmp_path):
    jobs.stream_file_ingest(spark, data_dir, tmp_path)
    rejected = Store(spark, tmp_path).read(updates.REJECTED_RECORDS).collect()
    audit = run_reference_sql("element_file_audit", data_dir).to_pylist()
    assert {row.download_id for row in rejected} == {
        row["download_id"] for row in audit if row["outcome"] != "ok"
    }
    assert sum(row.raw_line is not None for row in rejected) == sum(
        row["bad_records"] for row in audit
    )


def test_a_feed_without_files_gives_an_empty_table(spark, tmp_path):
    (tmp_path / "element_sets.parquet").mkdir()
    assert jobs.stream_latest_elements(spark, str(tmp_path)).isEmpty()
