"""Jobs that build and maintain the payload catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitgauge.operators import catalog
from orbitgauge.operators.extraction import Extraction
from orbitgauge.operators.joins import LookupTable
from orbitgauge.sources import catalog_json
from orbitgauge.sources.raw_files import read_catalog_pages
from orbitgauge.sources.scratch import materialize
from orbitgauge.sources.store import Store, Table
from orbitgauge.sources.tables import read_table

REJECTED_RESPONSES = Table("rejected_answers", key=("page_id",))
INCOMPLETE_LAUNCHES = Table("incomplete_launches")

# All stored launches, including those without payloads. Catalog rows are overwritten per launch.
CATALOG_LAUNCHES = Table("catalog_launches", key=("launch_id",))
CATALOG = Table(
    "catalog",
    ledger=CATALOG_LAUNCHES,
    shard_by="launch_id",
    sort_by=("launch_id", "satno"),
)

# Tracking numbers per launch, sorted ascending. Ingestion creates this table; merges only update it.
LAUNCH_NUMBERS = Table("launch_numbers", key=("launch_id",))


def payload_catalog(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Return the payloads of the listed launches, with appendage counts and box volume."""
    return Extraction.load(spark, data_dir, **scope).catalog()


def launch_object_ids(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Return each listed launch's sorted tracking numbers and their count, with the total across launches."""
    extraction = Extraction.load(spark, data_dir, **scope)
    payloads_df = extraction.catalog()
    return catalog.with_tracking_numbers(extraction.launches(), payloads_df).select(
        "launch_id",
        "satnos",
        F.array_size("satnos").cast("bigint").alias("objects"),
        payloads_df.select(F.count("*")).scalar().alias("total_objects"),
    )


def scan_catalog_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    json_folder: str | None = None,
) -> DataFrame:
    """Flatten the objects of all valid catalog pages into typed rows and quarantine invalid responses.

    Pages are read from the files in ``json_folder`` if given, otherwise from the ``catalog_pages`` table.
    """
    responses_df = _answers(spark, data_dir, json_folder)
    Store(spark, out_dir).commit(
        {REJECTED_RESPONSES: catalog_json.get_rejected_responses(responses_df)}
    )
    return catalog_json.flatten_objects(responses_df)


def catalog_fetch_audit(
    spark: SparkSession, data_dir: str, *, json_folder: str | None = None
) -> DataFrame:
    """Report whether each paginated fetch retrieved all its pages and is therefore safe to use."""
    return catalog_json.audit_fetches(
        materialize(_answers(spark, data_dir, json_folder).drop("body", "objects"))
    )


def catalog_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    json_folder: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Store the enriched payloads of every completely fetched launch, and return the stored catalog."""
    store = Store(spark, out_dir)
    store_fetched_launches(store, _answers(spark, data_dir, json_folder), force=force)
    return store.read(CATALOG)


def catalog_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert fetched launches into the stored catalog and return each payload with its merge action.

    If the catalog does not exist, it is first seeded from ``space_objects``.
    """
    store = Store(spark, out_dir)
    if not store.has(CATALOG):
        seed_df = catalog.get_latest_payloads(
            read_table(spark, data_dir, "space_objects")
        )
        seed_df = materialize(
            seed_df.select(
                "launch_id",
                F.lit(None).cast("bigint").alias("fetch_id"),
                *seed_df.columns[1:],
            )
        )
        store.commit(
            _build_launch_tables(
                seed_df.select("launch_id").distinct(), seed_df, numbered=False
            )
        )
    return merge_fetched_launches(store, _answers(spark, data_dir))


def store_fetched_launches(
    store: Store, responses_df: DataFrame, *, force: bool = False
) -> None:
    """Store new launches, or all launches if ``force`` is set. Those without a complete fetch are only reported."""
    if store.has(CATALOG) and not store.has(LAUNCH_NUMBERS):
        store.commit(
            {
                LAUNCH_NUMBERS: catalog.with_tracking_numbers(
                    store.read(CATALOG_LAUNCHES), store.read(CATALOG)
                )
            }
        )
    if store.has(CATALOG) and not force:
        existing = LookupTable(store.read(CATALOG_LAUNCHES))
        responses_df = existing.join(
            responses_df, ["launch_id"], "left_anti", spread_by="page_id"
        ).select(responses_df.columns)
    responses_df = materialize(responses_df)
    fetches_df = materialize(catalog_json.audit_fetches(responses_df))
    launches_df = catalog.get_latest_complete_fetches(fetches_df)
    payloads_df = catalog.get_fetched_payloads(responses_df, fetches_df)
    store.commit(
        {
            **_build_launch_tables(
                launches_df.dropna().select("launch_id"), payloads_df, numbered=True
            ),
            INCOMPLETE_LAUNCHES: launches_df.filter("fetch_id IS NULL").select(
                "launch_id"
            ),
            REJECTED_RESPONSES: catalog_json.get_rejected_responses(responses_df),
        }
    )


def merge_fetched_launches(store: Store, responses_df: DataFrame) -> DataFrame:
    """Overwrite launches that differ from their latest complete fetch and return each payload's ``action``."""
    responses_df = materialize(responses_df)
    fetches_df = materialize(catalog_json.audit_fetches(responses_df))
    source_df = materialize(catalog.get_fetched_payloads(responses_df, fetches_df))
    diff_df = catalog.diff_catalog(
        store.read(CATALOG),
        source_df,
        catalog.get_latest_complete_fetches(fetches_df).dropna(),
    )
    changed = LookupTable(
        diff_df.filter("action IN ('inserted', 'updated', 'deleted')")
        .select("launch_id")
        .distinct()
    )
    if not changed.table.isEmpty():
        updates_df = changed.join(
            source_df, ["launch_id"], "left_semi", spread_by="satno"
        )
        store.commit(
            _build_launch_tables(
                changed.table, updates_df, numbered=store.has(LAUNCH_NUMBERS)
            )
        )
    return diff_df


def _build_launch_tables(
    launches_df: DataFrame, payloads_df: DataFrame, *, numbered: bool
) -> dict[Table, DataFrame]:
    optional_tables = (
        {LAUNCH_NUMBERS: catalog.with_tracking_numbers(launches_df, payloads_df)}
        if numbered
        else {}
    )
    return {
        CATALOG: catalog.with_derived_properties(payloads_df),
        CATALOG_LAUNCHES: launches_df,
        **optional_tables,
    }


def _answers(
    spark: SparkSession, data_dir: str, json_folder: str | None = None
) -> DataFrame:
    pages_df = (
        read_catalog_pages(spark, json_folder)
        if json_folder
        else read_table(spark, data_dir, "catalog_pages")
    )
    return catalog_json.parse_responses(pages_df)
