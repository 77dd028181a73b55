"""Readers for the input tables, stored as one Parquet file or directory per table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orbitgauge.schemas import DOUBLE, INPUT_TABLES
from orbitgauge.sources.scratch import shared_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, converting NaN to null."""
    # Any job may need scratch space once its data grows, so fail fast if none is available.
    shared_folder(spark)
    schema = INPUT_TABLES[name]
    return _nan_to_null(
        spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet"), schema
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that picks up new files as they arrive."""
    schema = INPUT_TABLES[name]
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source accepts a single file only through a glob; the braces make the path a glob.
    return _nan_to_null(reader.parquet(f"{data_dir}/{{{name}}}.parquet"), schema)


def _nan_to_null(df: DataFrame, schema: StructType) -> DataFrame:
    """Replace NaN with null. Both mean "missing" in the feeds, but Spark sorts NaN above every number."""
    return df.selectExpr(
        *(
            f"nanvl({f.name}, NULL) AS {f.name}" if f.dataType == DOUBLE else f.name
            for f in schema
        )
    )
