"""Spark execution helpers shared by the operators."""

import gc
import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitgauge.llm.arrays import slice_by_bytes
from orbitgauge.operators.joins import LookupTable
from orbitgauge.sources.scratch import materialize

Value = TypeVar("Value")

# Process text in slices of this size to bound a task's array sizes regardless of Spark's batch size.
SLICE_BYTES = 2**20

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def to_valid_text(column: str | Column) -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with roughly ``target_bytes`` in the ``text`` column."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], target_bytes):
            yield batch[row_slice]
        release_memory()


def release_memory() -> None:
    """Return unused memory to the OS. Python workers outlive their tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], text_col: str | Column, result_type: str
) -> Column:
    """Apply ``func`` to slices of a text column as a scalar Arrow UDF. No other column leaves the JVM."""

    @F.arrow_udf(result_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                func(texts[row_slice])
                for row_slice in slice_by_bytes(texts, SLICE_BYTES)
            )
            del texts
        release_memory()

    return text_udf(to_valid_text(text_col))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing existing columns with the same names.

    Exploding a single-element array prevents a downstream filter on one of the fields from
    recomputing the struct. Filters on other columns are still pushed down to the scan.
    """
    tmp_col = temp_column_name()
    df = df.withColumn(tmp_col, F.explode(F.array(struct_col)))
    return df.withColumns(
        {field: F.col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def nest_source_row(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``row`` struct that protects the source columns from being overwritten."""
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(text_col).alias("text"),
        F.struct("*").alias("row"),
    )


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def broadcast_factory(
    spark: SparkSession, factory: Callable[[], Value]
) -> Callable[[], Value]:
    """Broadcast a factory of bounded serialised size. Each Python worker calls it once and caches the result."""
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> Value:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["recipe"])()
            del cache["recipe"]
            # Objects that earlier jobs built on this worker can now be garbage collected.
            gc.collect()
            release_memory()
        return cache["built"]

    return get_or_create


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage, clean up its upstream shuffle files, and return a scan of the output."""
    conf = df.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)


def bounded_sample(
    df: DataFrame, key_col: str, max_rows: int, total_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest ``key_col`` hashes, independent of partitioning."""
    key_hash = F.xxhash64(key_col)
    # Prefilter to likely candidates in each task so the final merge does not grow with the table.
    fraction = min(1.0, (2 * max_rows + 100) / max(total_rows, 1))
    return (
        df.filter(key_hash <= 2.0**63 * (2 * fraction - 1))
        .orderBy(key_hash, *df.columns)
        .limit(max_rows)
    )


def in_fold(id_col: str, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return (F.crc32(F.col(id_col).cast("string")) % num_folds).eqNullSafe(fold)


def exclude_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Anti-join ``docs`` with the single-column ``ids``. Shuffles ``docs`` only if ``ids`` is too large to broadcast."""
    key = temp_column_name()
    return (
        LookupTable(ids.toDF(key))
        .join(docs.withColumn(key, F.col(id_col)), [key], "left_anti", spread_by=key)
        .drop(key)
    )
