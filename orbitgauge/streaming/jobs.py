"""Streaming jobs. Each run processes the files that have arrived since the last run with the same ``out_dir``.

``files_per_batch`` limits the micro-batch size. To run a job continuously, pass its update function
to ``sink.start`` with a trigger.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orbitgauge.operators.extraction import Extraction
from orbitgauge.sources.store import Store
from orbitgauge.sources.tables import stream_table
from orbitgauge.streaming import updates
from orbitgauge.streaming.sink import process_available


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None
) -> DataFrame:
    """Ingest new element downloads into a deduplicated table of element sets."""
    downloads = stream_table(spark, data_dir, "element_files", files_per_batch)
    ingested = process_available(
        downloads,
        Store(spark, out_dir),
        updates.ingest_downloads,
        updates.INGESTED_SETS,
    )
    return ingested.drop("line_number")


def stream_dedup_epochs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None
) -> DataFrame:
    """Deduplicate redelivered and refitted element sets, keeping one per object and epoch."""
    sets = stream_table(spark, data_dir, "element_sets", files_per_batch)
    return process_available(
        sets, Store(spark, out_dir), updates.keep_one_per_epoch, updates.EPOCH_SETS
    )


def stream_residuals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None
) -> DataFrame:
    """Score each incoming set against its predecessor, and correct earlier scores when sets arrive late."""
    sets = stream_table(spark, data_dir, "element_sets", files_per_batch)
    return process_available(
        sets, Store(spark, out_dir), updates.score_arrivals, updates.STREAMED_PAIRS
    )


def stream_latest_elements(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None
) -> DataFrame:
    """Maintain each object's latest element set and the interval since its previous epoch."""
    sets = stream_table(spark, data_dir, "element_sets", files_per_batch)
    return process_available(
        sets, Store(spark, out_dir), updates.keep_latest, updates.LATEST_SETS
    ).drop("previous_epoch")


def stream_daily_tracking(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    **scope
) -> DataFrame:
    """Maintain counts of tracked payloads and their late element sets per listed launch and day."""
    sets = stream_table(spark, data_dir, "element_sets", files_per_batch)
    update_fn = partial(
        updates.count_daily, Extraction.load(spark, data_dir, **scope).members
    )
    return process_available(
        sets, Store(spark, out_dir), update_fn, updates.DAILY_TRACKING
    )
