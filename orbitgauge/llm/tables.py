"""Read corpus tables, each stored as a Parquet file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``embeddings`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
