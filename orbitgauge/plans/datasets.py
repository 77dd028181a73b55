"""Jobs that build the wide dataset from precomputed residuals in a store, in downloads or in a cache."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitgauge.functions.physical import orbital_radius
from orbitgauge.functions.times import previous_epoch
from orbitgauge.learning.features import is_valid_model_row
from orbitgauge.operators.catalog import get_launch_members, deduplicate_launch_list
from orbitgauge.operators.extraction import (
    DATASET_COLUMNS,
    LONG_START,
    STUDY_END,
    STUDY_START,
    Extraction,
    join_catalog,
    get_listed_payloads,
    pair_within,
    read_selection,
)
from orbitgauge.operators.history import EPOCH_KEY
from orbitgauge.plans import catalog, downloads, extraction, refresh
from orbitgauge.plans.study_runs import ALL_STUDIES, LEARNING, WORKING_SET, study_table
from orbitgauge.schemas import ATTRIBUTES, DERIVED_COLUMNS, MEASURES, SCORE_COLUMNS
from orbitgauge.sources.catalog_json import parse_responses
from orbitgauge.sources.pandas_cache import PandasCache
from orbitgauge.sources.raw_files import read_catalog_pages, read_element_files
from orbitgauge.sources.scratch import materialize
from orbitgauge.sources.store import Store, Table
from orbitgauge.sources.tables import read_table

DATASET = Table("dataset", shard_by="launch_id", sort_by=("launch_id", *EPOCH_KEY))

# Requested launches, objects or files that are missing from the result, with the reason for each.
GAPS = Table("gaps")

ORBIT_COLUMNS = (
    *EPOCH_KEY,
    "object_name",
    "rcs_size",
    "eccentricity",
    "bstar",
    "inclination",
    "apoapsis",
    "periapsis",
)
_WORKING_COLUMNS = (
    "launch_id",
    *(name for name in ATTRIBUTES if name != "vimpelid"),
    *DERIVED_COLUMNS,
    *ORBIT_COLUMNS,
    "deltat",
    *MEASURES,
    "alt",
)


def stored_studies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    residual_dir: str | None = None,
    force: bool = False,
    **scope,
) -> DataFrame:
    """Write and return the working sets for the three studies and for ML, reusing stored residuals.

    Reads the residuals that ``launch_residuals`` or ``refresh_incremental`` wrote to ``residual_dir``
    (default: ``out_dir``). The archive is read and scored first only if none exist or ``force`` is set.
    Pass ``working_sets=out_dir`` to study and ML jobs to use the working sets as their input.
    """
    target = Store(spark, out_dir)
    source = Store(spark, residual_dir or target.path)
    if force or not (
        source.has(extraction.RESIDUALS) or source.has(refresh.REQUESTED_RESIDUALS)
    ):
        extraction.store_residuals(
            source, Extraction.load_long(spark, data_dir, **scope)
        )
    selection = read_selection(
        spark, data_dir, scope.get("launches"), scope.get("ignored")
    )
    study_names = write_working_sets(
        source, target, *selection, end=scope.get("end", STUDY_END)
    )
    study_dfs = (
        target.read(study_table(WORKING_SET, name)).select(
            F.lit(name).alias("study"), "*"
        )
        for name in study_names
    )
    return reduce(DataFrame.union, study_dfs)


def download_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    csv_folder: str | None = None,
    json_folder: str | None = None,
    launches: Sequence[str] | None = None,
    ignored: Sequence[int] | None = None,
    force: bool = False,
) -> DataFrame:
    """Write and return the wide dataset from raw catalog responses and element downloads in tables or folders."""
    pages = (
        read_catalog_pages(spark, json_folder)
        if json_folder
        else read_table(spark, data_dir, "catalog_pages")
    )
    files = (
        read_element_files(spark, csv_folder)
        if csv_folder
        else read_table(spark, data_dir, "element_files")
    )
    _, ignored_objects = read_selection(spark, data_dir, [], ignored)
    store = Store(spark, out_dir)
    store_download_dataset(
        store, pages, files, ignored_objects, launches=launches, force=force
    )
    return store.read(DATASET).select(
        "launch_id",
        "fetch_id",
        *ATTRIBUTES,
        *DERIVED_COLUMNS,
        "download_id",
        *ORBIT_COLUMNS,
        "launch_date",
        *SCORE_COLUMNS,
    )


def import_cache(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str,
    out_dir: str | None = None,
    *,
    catalog_folder: str = "catalog",
    launches: Sequence[str] | None = None,
    ignored: Sequence[int] | None = None,
) -> DataFrame:
    """Write and return the wide dataset from a CSV cache of histories and catalogs, without rescoring.

    The cache is not modified. ``GAPS`` records files that are empty or contain unreadable rows, as well
    as listed launches and requested payloads that have no file.
    """
    cache = PandasCache(spark, cache_dir, catalog_folder)
    store = Store(spark, out_dir)
    launch_list, ignored_objects = read_selection(spark, data_dir, launches, ignored)
    files = materialize(cache.files())
    residuals = materialize(
        cache.residuals().selectExpr(
            "*", "norad_cat_id + year(epoch) IS NOT NULL AS readable"
        )
    )
    payloads = materialize(
        cache.payloads().selectExpr("*", "satno IS NOT NULL AS readable")
    )

    listed_payloads = get_listed_payloads(
        payloads.where("readable").drop("readable"), launch_list
    )
    readable_flags = residuals.select("source_file", "readable").union(
        payloads.select("source_file", "readable")
    )
    valid_files = (
        readable_flags.groupBy("source_file")
        .agg(F.bool_and("readable").alias("readable"))
        .where("readable")
    )
    requested_objects = listed_payloads.selectExpr(
        "launch_id", "satno AS norad_cat_id"
    ).join(ignored_objects, "norad_cat_id", "left_anti")
    gaps = _union_gaps(
        unreadable_file=files.join(valid_files, "source_file", "left_anti").drop(
            "is_catalog"
        ),
        no_catalog_file=deduplicate_launch_list(launch_list)[["launch_id"]].subtract(
            files.where("is_catalog")[["launch_id"]]
        ),
        no_history_file=requested_objects.subtract(files[requested_objects.columns]),
    )
    dataset = join_catalog(
        residuals.where("readable"), listed_payloads, ignored_objects
    )
    store.commit({DATASET: dataset.select(*DATASET_COLUMNS), GAPS: gaps})
    return store.read(DATASET)


def write_working_sets(
    source: Store,
    target: Store,
    launch_list: DataFrame,
    ignored_objects: DataFrame,
    *,
    study_start: str | date = STUDY_START,
    learning_start: str | date = LONG_START,
    end: str | date = STUDY_END,
) -> list[str]:
    """Write the four working sets from a store of residuals, and return their names.

    ``GAPS`` records launches that are missing from the store or do not cover the requested date range.
    """
    tables = (extraction.RESIDUALS, extraction.PAYLOADS)
    if not source.has(extraction.RESIDUALS):
        tables = (refresh.REQUESTED_RESIDUALS, refresh.REQUESTED_PAYLOADS)
    residuals, payloads, launch_windows = map(source.read, (*tables, tables[0].ledger))
    study_start, learning_start, end = (
        F.lit(str(day)).cast("date") for day in (study_start, learning_start, end)
    )

    dataset = join_catalog(
        residuals, get_listed_payloads(payloads, launch_list), ignored_objects
    )
    dataset = dataset.withColumns(
        {"previous_epoch": previous_epoch(), "alt": orbital_radius()}
    )
    filters = {
        study.name: pair_within(study_start, end) & study.admits()
        for study in ALL_STUDIES
    }
    filters[LEARNING] = pair_within(learning_start, end) & is_valid_model_row()

    coverage = (
        deduplicate_launch_list(launch_list)
        .select("launch_id")
        .join(launch_windows, "launch_id", "left")
    )
    is_too_narrow = (F.col("start_day") > F.least(study_start, learning_start)) | (
        F.col("end_day") < end
    )
    gaps = _union_gaps(
        not_stored=coverage.where("start_day IS NULL"),
        narrow_window=coverage.where(is_too_narrow),
    )
    working_sets = {
        study_table(WORKING_SET, name): dataset.where(condition)[list(_WORKING_COLUMNS)]
        for name, condition in filters.items()
    }
    target.commit(
        {
            **working_sets,
            GAPS: gaps.select("launch_id", "start_day", "end_day", "reason"),
        }
    )
    return list(filters)


def store_download_dataset(
    store: Store,
    pages: DataFrame,
    files: DataFrame,
    ignored_objects: DataFrame,
    *,
    launches: Sequence[str] | None = None,
    force: bool = False,
) -> None:
    """Ingest new catalog responses and downloads (all if ``force`` is set) and join them into ``DATASET``.

    Each object is assigned to its most recently fetched launch and uses its latest download that produced
    pairs. Invalid responses are quarantined; ``GAPS`` records launches and objects with no output rows.
    """
    launch_filter = (
        F.lit(True) if launches is None else F.col("launch_id").isin(list(launches))
    )
    catalog.store_fetched_launches(
        store, parse_responses(pages.where(launch_filter)), force=force
    )
    downloads.store_download_residuals(store, files, force=force)

    payloads = store.read(catalog.CATALOG).where(launch_filter)
    residuals = store.read(downloads.DOWNLOAD_RESIDUALS).drop("launch_id")
    latest_downloads = residuals.groupBy("norad_cat_id").agg(
        F.max("download_id").alias("download_id")
    )
    ranked_payloads = payloads.withColumns(
        {"last_position": F.struct("fetch_id", "launch_id"), "entry_id": F.col("satno")}
    )
    dataset = join_catalog(
        residuals, ranked_payloads, ignored_objects, histories=latest_downloads
    )
    stored_dataset = store.publish(
        DATASET, dataset.select("fetch_id", "download_id", *DATASET_COLUMNS)
    )
    stored_ids = stored_dataset.select("norad_cat_id").distinct()
    gaps = _union_gaps(
        no_complete_fetch=store.read(catalog.INCOMPLETE_LAUNCHES),
        no_rows=get_launch_members(payloads, ignored_objects).join(
            stored_ids, "norad_cat_id", "left_anti"
        ),
    )
    store.commit({GAPS: gaps})


def _union_gaps(**gaps_by_reason: DataFrame) -> DataFrame:
    labelled_gaps = (
        df.withColumn("reason", F.lit(reason)) for reason, df in gaps_by_reason.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_gaps
    )
