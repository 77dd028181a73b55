"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from orbitgauge.sources.files import TemporaryFolder

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_block")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/orbitgauge-{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and return a DataFrame that reads it.

    Unlike a cache, the table survives executor loss. Later scans benefit from column pruning, and
    the planner knows the actual size: it broadcasts the table only below the broadcast threshold,
    and otherwise plans a new shuffle, which lets adaptive query execution split a skewed join.
    The table is deleted on application exit.
    """
    materialized_df, folder = materialize_with_folder(df)
    _scoped_folders.get([]).append(folder)
    return materialized_df


def materialize_with_folder(df: DataFrame) -> tuple[DataFrame, TemporaryFolder]:
    """Like ``materialize``, but also return the table's folder so that the caller controls cleanup."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "stage")
    folder = TemporaryFolder(spark, path)
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path), folder


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """On exit, delete the tables this thread materialized within the context. Intended for long-running jobs."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.discard()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. If unset, only local sessions fall back to a temp folder, deleted on exit."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="orbitgauge-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
