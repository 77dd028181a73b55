"""Write a stream to a store with exactly-once semantics.

Late rows must never be dropped, so a watermark cannot be used to expire state on the executors.
State is kept in the store's tables instead: each micro-batch reads the affected keys and commits
their new values atomically with its batch ID.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orbitgauge.sources.scratch import short_lived_tables
from orbitgauge.sources.store import Store, Table

Update = Callable[[Store, DataFrame], Mapping[Table, DataFrame]]

# Number of micro-batches between table compactions.
COMPACT_EVERY = 64


def start(
    stream: DataFrame, store: Store, update_fn: Update, *, name: str, **trigger
) -> StreamingQuery:
    """Start a query that commits the tables returned by ``update_fn`` for each micro-batch.

    A batch that Spark replays after a restart is skipped if it was already committed. Progress is
    checkpointed in the store under ``name``. Without a ``trigger``, the query processes all
    available data and stops.
    """
    progress_key = f"{name}_batch"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.note(progress_key)
        if last_batch_id is not None and batch_id <= last_batch_id:
            return
        with short_lived_tables():
            tables = update_fn(store, batch_df)
            store.commit(tables, **{progress_key: batch_id})
        if (batch_id + 1) % COMPACT_EVERY == 0:
            store.compact(*tables)

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{store.path}/_streams/{name}"
    )
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def process_available(
    stream: DataFrame, store: Store, update_fn: Update, result_table: Table
) -> DataFrame:
    """Process all data that has arrived since the last run and return the rows of ``result_table``."""
    start(stream, store, update_fn, name=result_table.name).awaitTermination()
    if not store.has(result_table):
        store.commit(update_fn(store, store.spark.createDataFrame([], stream.schema)))
    return store.read(result_table)
