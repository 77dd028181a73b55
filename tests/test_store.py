"""Tests for the result store and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from orbitgauge.sources import store as store_module
from orbitgauge.sources.files import Folder
from orbitgauge.sources.scratch import materialize, shared_folder, short_lived_tables
from orbitgauge.sources.store import Store, Table
from orbitgauge.sources.tables import read_table
from tests.support import final_plan, values

SNAPSHOT = Table("snapshot")
KEYED = Table("keyed", key=("key",))
KEYS = Table("keys", key=("key",))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path)


@pytest.fixture(params=[False, True], ids=["parquet", "csv"])
def grouped(request):
    return Table(
        "grouped",
        ledger=KEYS,
        shard_by="key",
        sort_by=("key", "value"),
        csv=request.param,
    )


def rows(spark, *pairs):
    return spark.createDataFrame(list(pairs), "key string, value int")


def keys(spark, *names):
    return spark.createDataFrame([(name,) for name in names], "key string")


def test_commit_overwrites_snapshot_table_and_upserts_keyed_table(spark, store):
    store.commit(dict.fromkeys([SNAPSHOT, KEYED], rows(spark, ("a", 1), ("b", 2))))
    previous_df = store.read(KEYED)
    store.commit(dict.fromkeys([SNAPSHOT, KEYED], rows(spark, ("b", None), ("c", 3))))
    assert values(store.read(SNAPSHOT)) == [("b", None), ("c", 3)]
    assert values(store.read(KEYED)) == [("a", 1), ("b", None), ("c", 3)]
    assert values(store.read(KEYED, among=keys(spark, "b", "z"))) == [("b", None)]
    assert store.read(KEYED, value=2).isEmpty()
    assert values(previous_df) == [("a", 1), ("b", 2)]


def test_commit_replaces_or_deletes_all_rows_for_each_ledger_key(spark, store, grouped):
    store.commit({grouped: rows(spark), KEYS: keys(spark)})
    assert store.read(grouped).isEmpty()
    store.commit(
        {
            grouped: rows(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4)),
            KEYS: keys(spark, "a", "b", "c"),
        }
    )
    store.commit({grouped: rows(spark, ("a", 5)), KEYS: keys(spark, "a", "b")})
    assert values(store.read(grouped)) == [("a", 5), ("c", 4)]
    store.compact(grouped, KEYS)
    assert values(store.read(grouped)) == [("a", 5), ("c", 4)]
    assert not any("commit=2" in path for path in store.read(grouped).inputFiles())


def test_single_key_lookup_prunes_other_shards(spark, store, grouped, tmp_path):
    names = [f"key {i}" for i in range(40)]
    store.commit(
        {grouped: rows(spark, *zip(names, range(40))), KEYS: keys(spark, *names)}
    )
    first_shard, *other_shards = sorted(tmp_path.glob("grouped/*/shard=*"))
    reader = spark.read.option("header", True).format(
        "csv" if grouped.csv else "parquet"
    )
    lookup_key = reader.load(str(first_shard)).first().key
    for path in (path for shard in other_shards for path in shard.glob("part-*")):
        path.write_text("ruined by the test")
    assert other_shards and values(store.read(grouped, key=lookup_key)) == [
        (lookup_key, names.index(lookup_key))
    ]


def test_reading_recent_keys_pushes_down_recency_filter(spark, store, capsys):
    table = Table("recent", key=("value",), recency="value")
    for pairs in [("a", 1), ("b", 2)], [("c", 8), ("d", 9)], [("e", 9)]:
        store.commit({table: rows(spark, *pairs)})
    result_df = store.read(
        table, among=spark.createDataFrame([(9,), (12,)], "value int")
    )
    assert values(result_df) == [("e", 9)]
    assert "GreaterThanOrEqual(value" in final_plan(result_df, capsys)


def test_upsert_reads_and_compacts_only_the_affected_shard(spark, store, tmp_path):
    table = Table("sharded", key=("key",), shard_by="key")
    names = [f"key {i}" for i in range(40)]
    store.commit({table: rows(spark, *zip(names, range(40)))})
    store.commit({table: rows(spark, (names[0], 99))})
    df = store.read(table, among=keys(spark, names[0]))
    assert (
        values(df) == [(names[0], 99)]
        and len({Path(path).parent.name for path in df.inputFiles()}) == 1
    )

    rows_before = values(store.read(table))
    store.compact(table)
    assert values(store.read(table)) == rows_before and len(rows_before) == 40
    assert len(list(tmp_path.glob("sharded/commit=3/shard=*"))) == 1
    assert {Path(path).parents[1].name for path in store.read(table).inputFiles()} == {
        "commit=1",
        "commit=3",
    }


def test_long_commit_log_is_read_without_directory_listing(spark, store, monkeypatch):
    monkeypatch.delattr(Folder, "names")
    for i in range(70):
        store.commit({}, progress=i)
        assert Store(spark, store.path).note("progress") == i


def test_shard_count_scales_with_input_size(spark, store, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "INPUT_BYTES_PER_SHARD", 1000)
    store.commit({Table("large", shard_by="id"): materialize(spark.range(2000))})
    assert len(list(tmp_path.glob("large/*/shard=*"))) > store_module.MIN_SHARDS + 4


def test_interrupted_commit_leaves_store_unchanged(spark, store, stop_at_commit):
    store.commit({KEYED: rows(spark, ("a", 1))}, progress=1)
    stop_at_commit()
    with pytest.raises(InterruptedError):
        store.commit(
            dict.fromkeys([SNAPSHOT, KEYED], rows(spark, ("a", 2), ("b", 2))),
            progress=2,
        )
    assert (values(store.read(KEYED)), store.note("progress"), store.has(SNAPSHOT)) == (
        [("a", 1)],
        1,
        False,
    )
    store.commit({KEYED: rows(spark, ("c", 3))})
    assert values(store.read(KEYED)) == [("a", 1), ("c", 3)]


def test_concurrent_commit_is_detected_and_not_overwritten(spark, store, monkeypatch):
    def commit_concurrently(*_):
        Store(spark, store.path).commit({KEYED: rows(spark, ("b", 2))})
        return {0}

    monkeypatch.setattr(store, "_write", commit_concurrently)
    with pytest.raises(RuntimeError, match="Another writer"):
        store.commit({KEYED: rows(spark, ("a", 1))})
    assert values(store.read(KEYED)) == [("b", 2)]


def test_reading_missing_table_raises_file_not_found(store):
    with pytest.raises(FileNotFoundError, match="snapshot"):
        store.read(SNAPSHOT)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_short_lived_tables_cleans_up_only_tables_created_in_scope(spark):
    def get_table_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    outer_dir = get_table_dir(materialize(spark.range(3)))
    with short_lived_tables():
        scoped_dir = get_table_dir(materialize(spark.range(3)))
    assert outer_dir.exists() and not scoped_dir.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_master_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        read_table(
            SimpleNamespace(conf={}, sparkContext=context), "tables", "element_sets"
        )
