"""Read the CSV cache of a single-machine pandas workflow for migration."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orbitgauge.operators.slicing import shuffle_partitions
from orbitgauge.orbit.constants import Status
from orbitgauge.schemas import PAYLOAD_CATALOG, RESIDUAL_HISTORY
from orbitgauge.sources import indexed_csv
from orbitgauge.sources.files import path_part


class PandasCache:
    """Reads histories from ``<folder>/<launch>/<number>.csv`` and catalogs from ``<folder>/<catalog>/<launch>.csv``."""

    def __init__(self, spark: SparkSession, folder: str, catalog: str = "catalog"):
        self._spark, self._folder = spark, str(folder)
        parent_name = path_part(F.col("source_file"), -2)
        self._stem = F.regexp_replace(
            path_part(F.col("source_file"), -1), r"\.csv$", ""
        )
        self._is_catalog = parent_name == catalog
        self._launch_id = F.when(self._is_catalog, self._stem).otherwise(parent_name)

    def files(self) -> DataFrame:
        """List each ``source_file`` with its ``launch_id``, ``is_catalog`` and, for histories, ``norad_cat_id``."""
        norad_cat_id = F.when(~self._is_catalog, self._stem.try_cast("bigint"))
        metadata_cols = {
            "launch_id": self._launch_id,
            "is_catalog": self._is_catalog,
            "norad_cat_id": norad_cat_id,
        }
        return (
            self._listed.select("source_file")
            .withColumns(metadata_cols)
            .coalesce(shuffle_partitions(self._spark))
        )

    def residuals(self) -> DataFrame:
        """Read the residual histories. Failed pairs have a null ``status`` because the files omit the reason."""
        status = F.when(F.col("errorx").isNotNull(), int(Status.OK))
        return self._read(RESIDUAL_HISTORY, ~self._is_catalog).withColumn(
            "status", F.coalesce("status", status)
        )

    def payloads(self) -> DataFrame:
        """Read the payload catalogs, assigning an ``entry_id`` that increases within each file."""
        return self._read(PAYLOAD_CATALOG, self._is_catalog).withColumn(
            "entry_id", F.col("line_order")
        )

    @cached_property
    def _listed(self) -> DataFrame:
        """Cached file listing shared by all reads."""
        return indexed_csv.list_files(self._spark, self._folder)

    def _read(self, schema: StructType, file_filter: Column) -> DataFrame:
        return indexed_csv.read_listed(
            self._listed.where(file_filter), schema
        ).withColumn("launch_id", self._launch_id)
