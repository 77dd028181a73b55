"""Jobs that ingest raw CSV downloads of element histories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitgauge.functions.times import epoch_within
from orbitgauge.operators.history import pair_sets
from orbitgauge.operators.residuals import score_pairs
from orbitgauge.operators.revisions import merge_records
from orbitgauge.schemas import ELEMENT_SETS, RETAINED_COLUMNS, RESIDUAL_HISTORY
from orbitgauge.sources import element_csv
from orbitgauge.sources.element_csv import REJECTED_RECORDS
from orbitgauge.sources.raw_files import read_element_files
from orbitgauge.sources.scratch import materialize
from orbitgauge.sources.store import Store, Table
from orbitgauge.sources.tables import read_table

ARCHIVE = Table("element_sets", key=("gp_id",), recency="gp_id")

# One row per ingested download, with its pair count and a reason if the count is zero.
DOWNLOADS = Table("downloads", key=("download_id",))
EMPTY_DOWNLOAD_COUNTS = Table("barren_download_counts")
DOWNLOAD_RESIDUALS = Table(
    "download_residuals",
    ledger=DOWNLOADS,
    shard_by="launch_id",
    sort_by=("launch_id", "norad_cat_id", "epoch"),
)


def scan_element_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    csv_folder: str | None = None,
) -> DataFrame:
    """Parse all downloads, quarantine invalid records and return the valid ones as a typed DataFrame.

    Downloads are read from ``csv_folder`` if given, otherwise from the ``element_files`` table.
    """
    parsed = materialize(
        element_csv.parse_downloads(_read_downloads(spark, data_dir, csv_folder))
    )
    Store(spark, out_dir).commit(
        {REJECTED_RECORDS: element_csv.get_rejected_records(parsed)}
    )
    return element_csv.good_records(parsed).select("download_id", *ELEMENT_SETS.names)


def element_file_audit(
    spark: SparkSession, data_dir: str, *, csv_folder: str | None = None
) -> DataFrame:
    """Return the outcome of each download. Any outcome other than ``ok`` warrants a retry."""
    return element_csv.audit_downloads(
        element_csv.parse_downloads(_read_downloads(spark, data_dir, csv_folder))
    )


def download_residuals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    csv_folder: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Write a separate residual history for each download, and return all stored histories."""
    store = Store(spark, out_dir)
    store_download_residuals(
        store, _read_downloads(spark, data_dir, csv_folder), force=force
    )
    return store.read(DOWNLOAD_RESIDUALS)


def element_history_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert downloads into the archive (seeded from ``element_sets``) and return each set with its merge action."""
    store = Store(spark, out_dir)
    if not store.has(ARCHIVE):
        store.commit({ARCHIVE: read_table(spark, data_dir, "element_sets").distinct()})
    return merge_into_archive(store, _read_downloads(spark, data_dir))


def store_download_residuals(
    store: Store, downloads: DataFrame, *, force: bool = False
) -> None:
    """Compute and write residuals for new downloads, or for all downloads if ``force`` is set.

    Downloads are scored independently, even for the same object. Invalid ones are recorded in ``DOWNLOADS``.
    """
    existing_outcomes = store.read(DOWNLOADS) if store.has(DOWNLOADS) else None
    if existing_outcomes is not None and not force:
        downloads = downloads.join(existing_outcomes, "download_id", "left_anti")
        if downloads.isEmpty():
            return

    parsed = materialize(element_csv.parse_downloads(downloads))
    in_window = epoch_within(F.col("request.window_start"), F.col("request.window_end"))
    valid_records = element_csv.good_records(parsed).filter(in_window)
    pairs = pair_sets(
        valid_records.select(
            "download_id",
            "request.launch_id",
            "line_number",
            "gp_id",
            *RETAINED_COLUMNS,
        ),
        history=["download_id", "norad_cat_id"],
        tiebreak=["gp_id", "line_number"],
    )
    outcomes = materialize(_summarise_outcomes(parsed, valid_records))
    all_outcomes = (
        outcomes
        if existing_outcomes is None
        else existing_outcomes.join(outcomes, "download_id", "left_anti").unionByName(
            outcomes
        )
    )
    store.commit(
        {
            DOWNLOAD_RESIDUALS: score_pairs(pairs).select(
                "download_id", *RESIDUAL_HISTORY.names
            ),
            DOWNLOADS: outcomes,
            EMPTY_DOWNLOAD_COUNTS: all_outcomes.filter("pairs = 0")
            .groupBy("reason")
            .count(),
            REJECTED_RECORDS: element_csv.get_rejected_records(parsed),
        }
    )


def merge_into_archive(store: Store, downloads: DataFrame) -> DataFrame:
    """Upsert new and updated element sets into the archive, and return every set with its ``action``."""
    parsed = materialize(element_csv.parse_downloads(downloads))
    valid_records = element_csv.good_records(parsed)
    archive = store.read(ARCHIVE)
    merged = merge_records(
        store.read(ARCHIVE, among=valid_records.select("gp_id").distinct()),
        valid_records,
    )
    changes = materialize(merged.filter("action != 'unchanged'"))
    store.commit(
        {
            ARCHIVE: changes.drop("action"),
            REJECTED_RECORDS: element_csv.get_rejected_records(parsed),
        }
    )
    return (
        archive.join(changes, "gp_id", "left_anti")
        .withColumn("action", F.lit("unchanged"))
        .unionByName(changes)
    )


def _summarise_outcomes(parsed: DataFrame, records_in_window: DataFrame) -> DataFrame:
    """Return the pair count for each download, with a reason if the count is zero."""
    pair_counts = (
        records_in_window.groupBy("download_id", "norad_cat_id")
        .agg(F.count_distinct("epoch").alias("epochs"))
        .groupBy("download_id")
        .agg(F.sum(F.col("epochs") - 1).alias("pairs"))
    )
    reason_expr = """CASE WHEN good_records = 0 THEN outcome WHEN pairs IS NULL THEN 'outside_window'
        WHEN pairs = 0 THEN 'single_epoch' END AS reason"""
    audit = element_csv.audit_downloads(parsed).join(pair_counts, "download_id", "left")
    return audit.selectExpr(
        "download_id", "norad_cat_id", "coalesce(pairs, 0) AS pairs", reason_expr
    )


def _read_downloads(
    spark: SparkSession, data_dir: str, csv_folder: str | None = None
) -> DataFrame:
    return (
        read_element_files(spark, csv_folder)
        if csv_folder
        else read_table(spark, data_dir, "element_files")
    )
