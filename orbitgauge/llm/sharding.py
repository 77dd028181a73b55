"""Assign rows to shards by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a 64-bit hash ring. A row is assigned to the first node
clockwise from its key, skipping nodes whose shard is full. Adding a shard therefore moves little
more than that shard's share of the rows, and no shard can exceed its capacity.

Probing the ring row by row would be sequential. However, all rows in an arc (the hash range ending
at a node) share a probe sequence, so the assignment only needs each arc's row count. The result maps
rank ranges within each arc to shards, and Spark ranks the rows. Rows are processed only by built-in
functions; the broadcast tables hold a few rows per virtual node, or a few thousand in total,
regardless of input size.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbitgauge.llm.tasks import temp_column_name

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

# An arc is skewed if it exceeds both this row count and this fraction of all rows.
# It gets _SALTS_PER_LOAD salt values per multiple of that threshold.
_CROWDED_ROWS, _CROWDED_SHARE = 10_000, 1 / 512
_SALTS_PER_LOAD = 8


def assign_shards(
    df: DataFrame,
    num_shards: int,
    *,
    key_col: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Add ``shard``, a zero-based shard id, and ``slot``, a contiguous zero-based row index within the shard.

    Every row is assigned, and empty input yields no rows. Null keys are hashed like any other. Rows
    with the same key are ranked by their other columns and may go to different shards. Existing
    ``shard`` and ``slot`` columns are replaced. ``df`` is scanned twice (keys only the first time)
    and shuffled once. A skewed key requires a third scan and is ranked across multiple tasks; only
    exact duplicate rows are guaranteed to go to the same task.

    Args:
        virtual_nodes: Virtual nodes per shard. Higher values reduce overflow.
        slack: Fraction by which a shard may exceed the mean load. At 0, shard sizes differ by at
            most one row; higher values move fewer rows off their initial shard.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "There must be a shard and a virtual node, and slack cannot be negative."
        )
    spark = df.sparkSession
    ring = _build_hash_ring(spark, num_shards, virtual_nodes)
    row_col = temp_column_name()
    hashed_df = _with_arc(
        df.select(F.xxhash64(key_col).alias("position"), F.struct("*").alias(row_col)),
        ring,
    )

    arc_counts = dict(hashed_df.groupBy("arc").count().collect())
    assignments = _assign_arcs_to_shards(
        ring,
        arc_counts,
        _compute_shard_capacities(sum(arc_counts.values()), num_shards, slack),
    )
    assignments = _create_literal_df(
        spark,
        assignments,
        "arc int, first_rank long, last_rank long, shard int, first_slot long",
    )

    assigned_df = (
        _with_arc_rank(hashed_df, arc_counts, F.xxhash64(F.col(row_col).cast("string")))
        .select("arc", row_col, "rank")
        .join(F.broadcast(assignments), "arc")
        .filter("rank BETWEEN first_rank AND last_rank")
    )
    source_cols = [
        F.col(row_col)[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return assigned_df.select(
        *source_cols, "shard", F.expr("first_slot + rank - first_rank").alias("slot")
    )


def _build_hash_ring(spark: SparkSession, num_shards: int, virtual_nodes: int) -> list:
    """Return the virtual nodes in clockwise order. A node's position is independent of the shard count."""
    nodes_df = spark.range(num_shards * virtual_nodes, numPartitions=1).selectExpr(
        f"int(id div {virtual_nodes}) AS shard", f"int(id % {virtual_nodes}) AS replica"
    )
    return sorted(
        nodes_df.select(
            F.xxhash64("shard", "replica").alias("position"), "shard", "replica"
        ).collect()
    )


def _with_arc(df: DataFrame, ring: Sequence) -> DataFrame:
    """Add ``arc``, the index of the first node at or after ``position``.

    Binning the hash space turns the range join into an equi-join.
    """
    ends = [node.position for node in ring]
    hash_ranges = zip(
        [*range(len(ring)), 0], [_LOWEST, *(end + 1 for end in ends)], [*ends, _HIGHEST]
    )
    hash_ranges = [(arc, low, high) for arc, low, high in hash_ranges if low <= high]
    arcs_df = _create_literal_df(
        df.sparkSession, hash_ranges, "arc int, low long, high long"
    )
    shift = 64 - len(ring).bit_length()
    bins_df = arcs_df.withColumn(
        "cell",
        F.explode(F.sequence(F.shiftright("low", shift), F.shiftright("high", shift))),
    )
    return (
        df.withColumn("cell", F.shiftright("position", shift))
        .join(F.broadcast(bins_df), "cell")
        .filter("position BETWEEN low AND high")
    )


def _with_arc_rank(
    df: DataFrame, arc_counts: dict[int, int], row_hash: Column
) -> DataFrame:
    """Add a zero-based ``rank`` within each arc. Skewed arcs are salted by ``row_hash`` and ranked in parallel."""
    spark = df.sparkSession
    window = Window.orderBy(F.desc("position"), row_hash)
    threshold = max(_CROWDED_ROWS, math.ceil(_CROWDED_SHARE * sum(arc_counts.values())))
    skewed_arcs = [
        (arc, _SALTS_PER_LOAD * count // threshold)
        for arc, count in arc_counts.items()
        if count > threshold
    ]
    if not skewed_arcs:
        return df.withColumn("rank", F.row_number().over(window.partitionBy("arc")) - 1)

    salt_counts_df = _create_literal_df(spark, skewed_arcs, "arc int, lanes int")
    salted_df = df.join(F.broadcast(salt_counts_df), "arc", "left").withColumn(
        "lane", F.pmod(row_hash, "lanes")
    )
    rank_offsets, running_counts = [], Counter()
    for arc, salt, count in sorted(
        salted_df.filter("lanes IS NOT NULL").groupBy("arc", "lane").count().collect()
    ):
        rank_offsets.append((arc, salt, running_counts[arc]))
        running_counts[arc] += count
    rank_offsets = _create_literal_df(
        spark, rank_offsets, "arc int, lane long, start long"
    )
    rank = (
        F.coalesce("start", F.lit(0))
        + F.row_number().over(window.partitionBy("arc", "lane"))
        - 1
    )
    return salted_df.join(
        F.broadcast(rank_offsets), ["arc", "lane"], "left"
    ).withColumn("rank", rank)


def _compute_shard_capacities(
    total_rows: int, num_shards: int, slack: float
) -> list[int]:
    if slack:
        return [math.ceil(total_rows * (1 + slack) / num_shards)] * num_shards
    return [
        total_rows // num_shards + (shard < total_rows % num_shards)
        for shard in range(num_shards)
    ]


def _assign_arcs_to_shards(
    ring: Sequence, arc_counts: dict[int, int], capacities: Sequence[int]
) -> list[tuple]:
    """Return each arc's shard assignments as ``(arc, first_rank, last_rank, shard, first_slot)`` tuples.

    Every arc tries its own node first, then overflows to the next node, and so on. Arcs are processed
    in replica order so that the same arcs overflow when the shard count changes.
    """
    loads, assignments = [0] * len(capacities), []
    pending = {
        arc: 0
        for arc in sorted(
            arc_counts, key=lambda arc: (ring[arc].replica, ring[arc].shard)
        )
    }
    for step in range(len(ring)):
        for arc, first_rank in list(pending.items()):
            shard = ring[(arc + step) % len(ring)].shard
            num_rows = min(
                arc_counts[arc] - first_rank, capacities[shard] - loads[shard]
            )
            if num_rows:
                assignments.append(
                    (arc, first_rank, first_rank + num_rows - 1, shard, loads[shard])
                )
                loads[shard] += num_rows
                pending[arc] += num_rows
            if pending[arc] == arc_counts[arc]:
                del pending[arc]
    return assignments


def _create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Build a small integer DataFrame from one query plan literal, so reading it needs no Python worker."""
    values = F.explode(
        F.from_json(F.lit(json.dumps(rows)), "array<array<long>>")
    ).alias("value")
    fields = (field.split() for field in schema.split(","))
    columns = [
        F.col("value")[index].cast(dtype).alias(name)
        for index, (name, dtype) in enumerate(fields)
    ]
    return spark.range(1, numPartitions=1).select(values).select(*columns)
