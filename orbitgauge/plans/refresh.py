"""Jobs that refresh stored residuals incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitgauge.functions.times import LATE_AFTER_HOURS, is_late
from orbitgauge.operators import requests as request_ops
from orbitgauge.operators.catalog import (
    get_launch_members,
    payloads,
    with_derived_properties,
)
from orbitgauge.operators.history import EPOCH_KEY, SET_COLUMNS, pair_sets
from orbitgauge.operators.joins import LookupTable
from orbitgauge.operators.residuals import score_pairs
from orbitgauge.operators.revisions import (
    PAIR_COLUMNS,
    changed_pairs,
    history_table,
    min_epoch_filter,
)
from orbitgauge.schemas import RESIDUAL_HISTORY, SCORE_COLUMNS
from orbitgauge.sources.scratch import materialize
from orbitgauge.sources.store import Store, Table
from orbitgauge.sources.tables import read_table

# One row per computed launch, with its window and the request that triggered the computation.
FINISHED_LAUNCHES = Table("finished_launches", key=("launch_id",))
REQUESTED_RESIDUALS = Table(
    "requested_residuals",
    ledger=FINISHED_LAUNCHES,
    shard_by="launch_id",
    sort_by=("launch_id", *EPOCH_KEY),
)
REQUESTED_PAYLOADS = Table("requested_payloads", ledger=FINISHED_LAUNCHES)
SCORED_PAIRS = history_table("scored_pairs")


def refresh_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each request can reuse stored residuals and, if not, why they must be computed."""
    return request_ops.plan_requests(read_table(spark, data_dir, "refresh_requests"))


def requested_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the objects and epochs each request would cover, to estimate its size before it runs."""
    requests = read_table(spark, data_dir, "refresh_requests")
    return request_ops.compute_request_sizes(
        requests,
        read_table(spark, data_dir, "element_sets"),
        _read_launch_members(spark, data_dir),
    )


def refresh_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, runs: int = 2
) -> DataFrame:
    """Process the request backlog in order, and return the stored residuals.

    The backlog is split into ``runs`` separately committed batches, so a failure loses at most one batch.
    The store holds complete histories and their catalog, so ``stored_studies`` can use it as input.
    """
    store = Store(spark, out_dir)
    requests = read_table(spark, data_dir, "refresh_requests")
    source_dfs = [
        read_table(spark, data_dir, name)
        for name in ("element_sets", "space_objects", "ignored_objects")
    ]
    for batch_end_id in requests.approxQuantile(
        "request_id", [run / runs for run in range(runs)], 0.01
    )[1:]:
        process_requests(
            store, requests.filter(F.col("request_id") <= batch_end_id), *source_dfs
        )
    process_requests(store, requests, *source_dfs)
    return store.read(REQUESTED_RESIDUALS).select(
        "launch_id", *EPOCH_KEY, *SCORE_COLUMNS
    )


def late_element_repair(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    late_after_hours: int = LATE_AFTER_HOURS,
) -> DataFrame:
    """Upsert and return pairs added or changed by late-arriving element sets. Seed a new store from on-time sets."""
    store = Store(spark, out_dir)
    element_sets = read_table(spark, data_dir, "element_sets")
    is_late_arrival = is_late(late_after_hours)
    if not store.has(SCORED_PAIRS):
        on_time_sets = element_sets.filter(~is_late_arrival).select(*SET_COLUMNS)
        store.commit(
            {SCORED_PAIRS: score_pairs(pair_sets(on_time_sets)).select(*PAIR_COLUMNS)}
        )
    return repair_pairs(store, element_sets, element_sets.filter(is_late_arrival))


def process_requests(
    store: Store,
    requests: DataFrame,
    element_sets: DataFrame,
    objects: DataFrame,
    ignored_objects: DataFrame,
) -> int:
    """Process new requests and return the number of launches computed.

    A launch's rows, its entry in ``FINISHED_LAUNCHES`` and the last processed request ID are
    committed atomically, so a partially written launch is never marked as finished.
    """
    if (watermark := store.note("last_request_id")) is not None:
        requests = requests.filter(F.col("request_id") > watermark)
    last_request_id = requests.agg(F.max("request_id")).first()[0]
    finished_launches = (
        store.read(FINISHED_LAUNCHES) if store.has(FINISHED_LAUNCHES) else None
    )
    if last_request_id is None and finished_launches is not None:
        return 0

    pending_launches = materialize(
        request_ops.launches_to_compute(requests, finished_launches)
    )
    launch_count = pending_launches.count()
    outputs = {}
    if launch_count or finished_launches is None:
        residuals = request_ops.compute_window_residuals(
            element_sets, get_launch_members(objects, ignored_objects), pending_launches
        )
        pending_payloads = LookupTable(pending_launches).join(
            payloads(objects), ["launch_id"], "left_semi", spread_by="satno"
        )
        outputs = {
            REQUESTED_RESIDUALS: residuals.select(*RESIDUAL_HISTORY.names),
            REQUESTED_PAYLOADS: with_derived_properties(pending_payloads),
            FINISHED_LAUNCHES: pending_launches,
        }
    store.commit(outputs, last_request_id=last_request_id)
    return launch_count


def repair_pairs(
    store: Store, element_sets: DataFrame, new_sets: DataFrame
) -> DataFrame:
    """Upsert and return the pairs added or changed by ``new_sets``, which must be a subset of ``element_sets``."""
    stored_pairs = store.read(
        SCORED_PAIRS, among=new_sets.select("norad_cat_id").distinct()
    ).filter(min_epoch_filter(new_sets))
    changes = materialize(changed_pairs(element_sets, new_sets, stored_pairs))
    if not changes.isEmpty():
        store.commit({SCORED_PAIRS: changes.drop("action")})
    return changes


def _read_launch_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_launch_members(
        read_table(spark, data_dir, "space_objects"),
        read_table(spark, data_dir, "ignored_objects"),
    )
