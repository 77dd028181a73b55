"""Jobs that extract the residual histories of the listed launches.

Jobs that accept ``**scope`` forward it to ``Extraction.load``. The options are ``launches``, ``ignored``,
``start``, ``end``, ``deep_space`` and ``strict``.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitgauge.operators import diagnostics
from orbitgauge.operators.extraction import CANONICAL_ORDER, DATASET_COLUMNS, Extraction
from orbitgauge.operators.history import EPOCH_KEY
from orbitgauge.operators.ordering import paginate, with_group_index, with_row_index
from orbitgauge.operators.residuals import score_pairs
from orbitgauge.sources.store import Store, Table

_HISTORY_ORDER = ("launch_id", *EPOCH_KEY)

# One row per stored launch, with its extraction window.
LAUNCHES = Table("launches", key=("launch_id",))
PAYLOADS = Table(
    "payloads", ledger=LAUNCHES, shard_by="launch_id", sort_by=("launch_id", "satno")
)
RESIDUALS = Table(
    "residuals", ledger=LAUNCHES, shard_by="launch_id", sort_by=_HISTORY_ORDER
)

PAYLOADS_CSV = replace(
    PAYLOADS,
    name="payloads_csv",
    ledger=replace(LAUNCHES, name="payloads_csv_launches"),
    csv=True,
)
RESIDUALS_CSV = replace(
    RESIDUALS,
    name="residuals_csv",
    ledger=replace(LAUNCHES, name="residuals_csv_launches"),
    csv=True,
)


def launch_residuals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **scope
) -> DataFrame:
    """Overwrite each listed launch's residual histories and catalog, and return the stored residuals."""
    store = Store(spark, out_dir)
    store_residuals(store, Extraction.load(spark, data_dir, **scope))
    return store.read(RESIDUALS)


def store_residuals(store: Store, extraction: Extraction) -> None:
    date_range = {"start_day": extraction.start, "end_day": extraction.end}
    launches = extraction.launches().withColumns(
        {name: F.lit(str(day)).cast("date") for name, day in date_range.items()}
    )
    store.commit(
        {
            RESIDUALS: extraction.residuals(),
            PAYLOADS: extraction.catalog(),
            LAUNCHES: launches,
        }
    )


def read_launch(store: Store, launch_id: str) -> DataFrame:
    """Read a launch's stored residuals, ordered by object and epoch."""
    return store.read(RESIDUALS, launch_id=launch_id).orderBy(*EPOCH_KEY)


def read_object(
    store: Store, norad_cat_id: int, launch_id: str | None = None
) -> DataFrame:
    """Read an object's stored residuals, ordered by launch and epoch. Pass ``launch_id`` to prune other shards."""
    launch_filter = {} if launch_id is None else {"launch_id": launch_id}
    return store.read(RESIDUALS, norad_cat_id=norad_cat_id, **launch_filter).orderBy(
        *_HISTORY_ORDER
    )


def launch_dataset(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Return the wide dataset used by all studies: residuals joined to each satellite's physical properties."""
    return (
        Extraction.load(spark, data_dir, **scope).dataset().selectExpr(*DATASET_COLUMNS)
    )


def residual_csv_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **scope
) -> DataFrame:
    """Write the residual histories as CSV for tools without Parquet support, and read them back with their schema."""
    extraction = Extraction.load(spark, data_dir, **scope)
    return _roundtrip(
        Store(spark, out_dir), RESIDUALS_CSV, extraction.residuals(), extraction
    )


def catalog_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **scope
) -> DataFrame:
    """Write the payload catalog as CSV, overwriting the listed launches, and read it back with its schema."""
    extraction = Extraction.load(spark, data_dir, **scope)
    return _roundtrip(
        Store(spark, out_dir), PAYLOADS_CSV, extraction.catalog(), extraction
    )


def failed_objects(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Find requested payloads with missing or failed residuals, as candidates for the ignore list."""
    return diagnostics.find_failed_objects(Extraction.load(spark, data_dir, **scope))


def designator_mismatches(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Find objects that lose residuals or get another object's properties when joined on designator."""
    return diagnostics.find_designator_mismatches(
        Extraction.load(spark, data_dir, **scope)
    )


def canonical_order(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Return each row's global and per-object index, ordered by launch list position, object and epoch."""
    keys = (
        Extraction.load(spark, data_dir, **scope)
        .dataset(scored=False)
        .select("launch_id", *CANONICAL_ORDER)
    )
    indexed = with_group_index(
        with_row_index(keys, CANONICAL_ORDER),
        "norad_cat_id",
        "row_index",
        "object_index",
    )
    return indexed.select("row_index", *_HISTORY_ORDER, "object_index")


def row_slice(
    spark: SparkSession,
    data_dir: str,
    *,
    starts: Sequence[int] = (0, 300, 700),
    size: int = 70,
    **scope
) -> DataFrame:
    """Return pages of the ordered dataset, running the orbit model only on the rows in those pages."""
    extraction = Extraction.load(spark, data_dir, **scope)
    pairs = extraction.dataset(scored=False).select(
        "launch_id", *CANONICAL_ORDER, "elements", "previous_elements"
    )
    scored = score_pairs(
        paginate(pairs, CANONICAL_ORDER, starts, size), deep_space=extraction.deep_space
    )
    return scored.select(
        "row_index", "page_start", *_HISTORY_ORDER, "overallcovariance"
    )


def _roundtrip(
    store: Store, table: Table, df: DataFrame, extraction: Extraction
) -> DataFrame:
    store.commit({table: df, table.ledger: extraction.launches()})
    return store.read(table)
