"""Compute each micro-batch's upserts to the stored tables. Results are independent of order and batching."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitgauge.functions.times import is_late, previous_epoch, seconds_between
from orbitgauge.operators.history import (
    EPOCH_KEY,
    SET_COLUMNS,
    deduplicate_by_epoch,
    pair_sets,
)
from orbitgauge.operators.joins import LookupTable
from orbitgauge.operators.picking import first_per_key, last_per_key
from orbitgauge.operators.residuals import score_pairs
from orbitgauge.operators.revisions import (
    PAIR_COLUMNS,
    REVISABLE_COLUMNS,
    changed_pairs,
    history_table,
    min_epoch_filter,
)
from orbitgauge.sources import element_csv
from orbitgauge.sources.element_csv import REJECTED_RECORDS
from orbitgauge.sources.scratch import materialize
from orbitgauge.sources.store import Store, Table

INGESTED_SETS = Table("ingested_sets", key=("gp_id",), recency="gp_id")
EPOCH_SETS = Table("epoch_sets", key=EPOCH_KEY, recency="epoch")
LATEST_SETS = Table("latest_sets", key=("norad_cat_id",))

PAIRED_SETS = history_table("paired_sets")
STREAMED_PAIRS = history_table("streamed_pairs")
NEWEST_PAIRED_SETS = Table(
    "newest_paired_sets", key=("norad_cat_id",), shard_by="norad_cat_id"
)

COUNTED_SETS = Table(
    "counted_sets", key=("launch_id", "epoch_day", "gp_id"), recency="epoch_day"
)
DAILY_TRACKING = Table("daily_tracking", key=("launch_id", "epoch_day"))


def ingest_downloads(store: Store, downloads: DataFrame) -> dict[Table, DataFrame]:
    """Keep the latest delivery of each set, with its first and last download IDs and its delivery count."""
    parsed = materialize(element_csv.parse_downloads(downloads))
    valid_records = element_csv.good_records(parsed).selectExpr(
        "gp_id",
        *EPOCH_KEY,
        *REVISABLE_COLUMNS,
        "tle_line1",
        "tle_line2",
        "line_number",
        "download_id AS first_download_id",
        "download_id AS last_download_id",
        "1L AS deliveries",
    )
    merged = last_per_key(
        _union_with_stored(store, INGESTED_SETS, valid_records),
        INGESTED_SETS.key,
        ["last_download_id", "line_number"],
        first_download_id=F.min("first_download_id"),
        last_download_id=F.max("last_download_id"),
        deliveries=F.sum("deliveries"),
    )
    return {
        INGESTED_SETS: merged,
        REJECTED_RECORDS: element_csv.get_rejected_records(parsed),
    }


def keep_one_per_epoch(store: Store, sets: DataFrame) -> dict[Table, DataFrame]:
    """Keep the set with the lowest ``gp_id`` per object and epoch, with a running delivery count."""
    combined = _union_with_stored(
        store, EPOCH_SETS, sets.selectExpr(*SET_COLUMNS, "1L AS deliveries")
    )
    return {
        EPOCH_SETS: first_per_key(
            combined, EPOCH_KEY, ["gp_id"], deliveries=F.sum("deliveries")
        )
    }


def keep_latest(store: Store, sets: DataFrame) -> dict[Table, DataFrame]:
    """Keep each object's latest set, with the previous epoch and the interval between the two."""
    incoming = sets.selectExpr(
        *SET_COLUMNS, "CAST(NULL AS TIMESTAMP_NTZ) AS previous_epoch"
    )
    combined = _union_with_stored(store, LATEST_SETS, incoming)
    deduplicated = first_per_key(
        combined, EPOCH_KEY, ["gp_id"], previous_epoch=F.max("previous_epoch")
    )
    # Spark limits each task to the latest two epochs per object before the shuffle.
    latest_first = Window.partitionBy("norad_cat_id").orderBy(F.desc("epoch"))
    latest = (
        deduplicated.withColumn("age", F.row_number().over(latest_first))
        .filter("age <= 2")
        .withColumn(
            "previous_epoch",
            F.greatest("previous_epoch", F.lead("epoch").over(latest_first)),
        )
        .filter("age = 1")
    )
    return {
        LATEST_SETS: latest.drop("age").withColumn(
            "deltat", seconds_between("previous_epoch", "epoch")
        )
    }


def score_arrivals(store: Store, sets: DataFrame) -> dict[Table, DataFrame]:
    """Return the batch's new and corrected pairs, plus the sets needed to pair future batches.

    An incoming set's predecessor is either its object's latest set or the earlier set of a stored pair
    that ends after it, so history is read only as far back as the start of those pairs.
    """
    incoming = materialize(
        deduplicate_by_epoch(
            _union_with_stored(store, PAIRED_SETS, sets.select(*SET_COLUMNS))
        )
    )
    candidates = _union_with_stored(store, NEWEST_PAIRED_SETS, incoming)
    if store.has(STREAMED_PAIRS):
        object_ids = incoming.select("norad_cat_id").distinct()
        affected = materialize(
            store.read(STREAMED_PAIRS, among=object_ids).filter(
                min_epoch_filter(incoming)
            )
        )
        history = store.read(PAIRED_SETS, among=object_ids).filter(
            min_epoch_filter(affected.withColumn("epoch", previous_epoch()))
        )
        pairs = changed_pairs(
            materialize(history.unionByName(candidates)), incoming, affected
        )
    else:
        pairs = score_pairs(pair_sets(incoming))
    latest = last_per_key(
        candidates.withColumn("lowest", -F.col("gp_id")),
        ["norad_cat_id"],
        ["epoch", "lowest"],
    )
    return {
        PAIRED_SETS: incoming,
        STREAMED_PAIRS: pairs.select(*PAIR_COLUMNS),
        NEWEST_PAIRED_SETS: latest.drop("lowest"),
    }


def count_daily(
    members: LookupTable, store: Store, sets: DataFrame
) -> dict[Table, DataFrame]:
    """Recompute the counts for each launch and day in the batch from all distinct sets seen so far."""
    observations = sets.select(
        "gp_id",
        "norad_cat_id",
        F.expr("date(epoch) AS epoch_day"),
        is_late().alias("late"),
    )
    incoming = combined = materialize(
        members.join(observations, ["norad_cat_id"], spread_by="gp_id").distinct()
    )
    if store.has(COUNTED_SETS):
        affected_keys = incoming.select(*DAILY_TRACKING.key).distinct()
        combined = incoming.unionByName(
            store.read(COUNTED_SETS, among=affected_keys)
        ).distinct()
    counts = combined.groupBy(*DAILY_TRACKING.key).agg(
        F.count("*").alias("n_sets"),
        F.count_distinct("norad_cat_id").alias("objects"),
        F.count_if("late").alias("late_sets"),
    )
    return {COUNTED_SETS: incoming, DAILY_TRACKING: counts}


def _union_with_stored(store: Store, table: Table, df: DataFrame) -> DataFrame:
    """Union ``df`` with the table's stored rows that have a matching key."""
    if not store.has(table):
        return df
    return df.unionByName(
        store.read(table, among=df.select(*table.key).distinct()).select(df.columns)
    )
