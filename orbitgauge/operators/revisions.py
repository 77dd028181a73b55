"""Compute incremental updates to an archive and its residuals from newly ingested element sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitgauge.operators.history import EPOCH_KEY, SET_COLUMNS, pair_sets
from orbitgauge.operators.joins import LookupTable
from orbitgauge.operators.picking import last_per_key
from orbitgauge.operators.residuals import score_pairs
from orbitgauge.schemas import ELEMENT_SETS, SCORE_COLUMNS
from orbitgauge.sources.scratch import materialize
from orbitgauge.sources.store import Table

# Columns that the feed may correct after an element set has been published.
REVISABLE_COLUMNS = ("object_name", "rcs_size", "decay_date")

DELIVERY_ORDER = ("download_id", "line_number")
PAIR_COLUMNS = (*EPOCH_KEY, "gp_id", "previous_gp_id", *SCORE_COLUMNS)


def history_table(name: str) -> Table:
    """Define a table keyed by object and epoch, laid out so updates read only affected shards and recent rows."""
    return Table(
        name,
        key=EPOCH_KEY,
        shard_by="norad_cat_id",
        sort_by=("epoch", "norad_cat_id"),
        recency="epoch",
    )


def min_epoch_filter(df: DataFrame) -> Column:
    """Build a filter for epochs at or after the earliest in ``df``, using a literal to enable file skipping."""
    min_epoch = df.select(F.min("epoch").cast("string")).first()[0]
    return F.col("epoch") >= F.lit(min_epoch).cast("timestamp_ntz")


def merge_records(archive: DataFrame, records: DataFrame) -> DataFrame:
    """Return the archive with downloaded records upserted, plus the ``action`` taken on each element set.

    Records are deduplicated by ``gp_id``, keeping the last delivered. New sets are inserted in full;
    existing sets are updated only with the record's non-null values in ``REVISABLE_COLUMNS``.
    """
    value_columns = [name for name in ELEMENT_SETS.names if name != "gp_id"]
    latest = last_per_key(
        records.select(*DELIVERY_ORDER, *ELEMENT_SETS.names), ["gp_id"], DELIVERY_ORDER
    )
    merge_exprs = (
        (
            f"coalesce(new.{name}, old.{name})"
            if name in REVISABLE_COLUMNS
            else f"if(old IS NULL, new.{name}, old.{name})"
        )
        for name in value_columns
    )
    is_updated = " OR ".join(
        f"(new.{name} IS NOT NULL AND NOT new.{name} <=> old.{name})"
        for name in REVISABLE_COLUMNS
    )
    return (
        archive.select("gp_id", F.struct(*value_columns).alias("old"))
        .join(
            latest.select("gp_id", F.struct(*value_columns).alias("new")),
            "gp_id",
            "full",
        )
        .selectExpr(
            "gp_id",
            *(f"{expr} AS {name}" for name, expr in zip(value_columns, merge_exprs)),
            f"CASE WHEN old IS NULL THEN 'inserted' WHEN {is_updated} THEN 'updated' ELSE 'unchanged' END AS action",
        )
    )


def changed_pairs(
    sets: DataFrame, new_sets: DataFrame, stored_pairs: DataFrame
) -> DataFrame:
    """Return the scored pairs to upsert into ``stored_pairs``, marked as ``inserted`` or ``updated``.

    A new set can add its own pair, change its successor's pair or replace a set with the same epoch. Only
    the epoch range around each object's new sets is re-paired, and only new or changed pairs are scored.

    Args:
        sets: All element sets, including ``new_sets``.
    """
    existing = stored_pairs.select(
        *EPOCH_KEY, F.struct("gp_id", "previous_gp_id").alias("stored")
    )
    changed = (
        pair_sets(_sets_around_arrivals(sets, new_sets))
        .join(existing, list(EPOCH_KEY), "left")
        .filter("stored IS DISTINCT FROM struct(gp_id, previous_gp_id)")
        .withColumn("action", F.expr("if(stored IS NULL, 'inserted', 'updated')"))
    )
    return score_pairs(changed).select(
        *EPOCH_KEY, "action", "gp_id", "previous_gp_id", *SCORE_COLUMNS
    )


def _sets_around_arrivals(sets: DataFrame, new_sets: DataFrame) -> DataFrame:
    """Return each affected object's sets from the epoch before its first new set to the epoch after its last."""
    epoch_ranges = new_sets.groupBy("norad_cat_id").agg(
        F.min("epoch").alias("first"), F.max("epoch").alias("last")
    )
    expanded_ranges = (
        LookupTable(epoch_ranges)
        .join(sets, ["norad_cat_id"], spread_by="epoch")
        .groupBy("norad_cat_id")
        .agg(
            F.expr(
                "coalesce(max(epoch) FILTER (WHERE epoch < first), min(first)) AS first"
            ),
            F.expr(
                "coalesce(min(epoch) FILTER (WHERE epoch > last), max(last)) AS last"
            ),
        )
    )
    sets_in_range = (
        LookupTable(expanded_ranges)
        .join(sets, ["norad_cat_id"], spread_by="epoch")
        .filter("epoch BETWEEN first AND last")
    )
    return materialize(sets_in_range.select(*SET_COLUMNS))
