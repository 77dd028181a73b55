import re
import zlib
from bisect import bisect_left
from collections import Counter

import pytest

from orbitgauge.llm.queries import document_shards
from orbitgauge.llm.sharding import assign_shards
from tests.llm.corpus import documents, write_corpus
from tests.support import final_plan, values


def keys(spark, count: int = 20_003, partitions: int = 4):
    return spark.range(count, numPartitions=partitions).toDF("doc_id")


def assert_gapless(sharded) -> Counter:
    assignments = values(sharded, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    return shard_sizes


@pytest.mark.parametrize("slack", [0, 0.05, 9])
def test_assignment_skips_only_full_shards_on_hash_ring(spark, slack):
    sharded = assign_shards(keys(spark, 2000), 10, virtual_nodes=3, slack=slack)
    shard_sizes = assert_gapless(sharded)
    capacity = round(200 * (1 + slack))
    assert shard_sizes.total() == 2000 and max(shard_sizes.values()) <= capacity

    nodes = values(
        spark.range(30).selectExpr(
            "xxhash64(int(id div 3), int(id % 3)) AS place", "id div 3 AS shard"
        )
    )
    overflow_count = 0
    for key_hash, shard in sharded.selectExpr("xxhash64(doc_id)", "shard").collect():
        start = bisect_left(nodes, (key_hash,))
        probe_order = [owner for _, owner in nodes[start:] + nodes[:start]]
        assert all(
            shard_sizes[skipped] == capacity
            for skipped in probe_order[: probe_order.index(shard)]
        )
        overflow_count += shard != probe_order[0]
    assert bool(overflow_count) == (slack < 9)


def test_adding_shard_reassigns_few_rows_and_preserves_balance(spark):
    before, after = (
        dict(assign_shards(keys(spark), shards).drop("slot").collect())
        for shards in (40, 41)
    )
    assert set(Counter(before.values()).values()) == {500, 501}
    assert set(Counter(after.values()).values()) == {487, 488}
    assert sum(before[key] != after[key] for key in before) < 3 * len(before) / 41


def test_assignment_is_independent_of_partitioning_and_uses_no_python_udfs(
    spark, capsys
):
    single_partition, multi_partition = (
        assign_shards(keys(spark, 500, partitions), 7) for partitions in (1, 9)
    )
    assert values(single_partition) == values(multi_partition)
    plan = final_plan(multi_partition, capsys)
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "RDD", "NestedLoop", "SinglePartition")
    )


def test_assigns_all_rows_with_duplicate_and_null_keys(spark):
    docs = documents(spark, ["a", "a", "b", None] * 5, ids=[1, 1, 1, None] * 5)
    sharded = assign_shards(docs, 3)
    assert sorted(assert_gapless(sharded).values()) == [6, 7, 7]
    assert values(sharded.drop("shard", "slot")) == values(docs.drop("shard", "slot"))


def test_skewed_key_is_ranked_in_subpartitions(spark, capsys):
    skewed = (
        keys(spark, 36_001, partitions).selectExpr("*", "doc_id * (doc_id % 3) AS site")
        for partitions in (1, 5)
    )
    single_partition, multi_partition = (
        assign_shards(df, 8, key_col="site") for df in skewed
    )
    assert sorted(assert_gapless(multi_partition).values()) == [4500] * 7 + [4501]
    assert values(single_partition) == values(multi_partition)
    assert values(multi_partition, "doc_id") == [(doc_id,) for doc_id in range(36_001)]
    plan = final_plan(multi_partition, capsys)
    assert re.search(r"hashpartitioning\(arc#\d+, lane#", plan)
    assert not any(
        keyword in plan
        for keyword in ("Python", "Arrow", "RDD", "NestedLoop", "SinglePartition")
    )


def test_job_measures_text_size_in_bytes(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=[{"doc_id": 1, "text": "é1"}, {"doc_id": 2}]
    )
    assert values(document_shards(spark, corpus_dir).drop("shard")) == [
        (1, 19, zlib.crc32("é1".encode()), "rows", 0, None),
        (2, 16, 0, "rows", 0, None),
    ]
