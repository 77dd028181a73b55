"""Shared helpers for the three study jobs, and jobs that run across all studies."""

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitgauge.operators import charts
from orbitgauge.operators.extraction import Extraction
from orbitgauge.operators.history import EPOCH_KEY
from orbitgauge.operators.studies import (
    DragStudy,
    ShortGapStudy,
    SizeStudy,
    Study,
    count_filter_attrition,
)
from orbitgauge.session import map_concurrently
from orbitgauge.sources.scratch import materialize
from orbitgauge.sources.store import Store, Table

ALL_STUDIES = (ShortGapStudy(), DragStudy(), SizeStudy())

STUDY_ROWS = Table(
    "study_rows", shard_by="launch_id", sort_by=("launch_id", *EPOCH_KEY)
)
FILTER_ATTRITION = Table("filter_attrition")
RELATION_POINTS = Table("relation_points", partition_by=("study", "x_name", "y_name"))

# One row per object in a stored study, with its launch ID and row count.
STUDY_OBJECTS = Table("study_objects", sort_by=("norad_cat_id",))

# Input rows written by ``stored_studies`` for each study and for model training.
WORKING_SET = replace(STUDY_ROWS, name="working_set")
LEARNING = "learning"


def study_table(table: Table, study: str) -> Table:
    """Namespace a table under the study's folder so that multiple studies can share a store."""
    return replace(table, name=f"{study}/{table.name}")


def filter_attrition(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Count the rows removed by each quality filter in each study."""
    return count_filter_attrition(
        Extraction.load(spark, data_dir, **scope).dataset(), *ALL_STUDIES
    )


def relation_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, **scope
) -> DataFrame:
    """Write and return the scatter chart points for all studies, partitioned by chart."""
    dataset = Extraction.load(spark, data_dir, **scope).dataset()
    return Store(spark, out_dir).publish(
        RELATION_POINTS, charts.build_study_points(dataset, *ALL_STUDIES)
    )


def labelled_points(spark: SparkSession, data_dir: str, **scope) -> DataFrame:
    """Return the points for study charts plotted against time or satellite name."""
    return charts.build_labelled_points(
        Extraction.load(spark, data_dir, **scope).dataset(), *ALL_STUDIES
    )


def study_rows(
    spark: SparkSession, data_dir: str, study: Study, scope: Mapping
) -> DataFrame:
    """Compute a study's rows on demand."""
    return study.rows(load_source_rows(spark, data_dir, study.name, scope))


def load_source_rows(
    spark: SparkSession, data_dir: str, study: str, scope: Mapping
) -> DataFrame:
    """Load study or training input from the ``working_sets`` folder if set, otherwise from the scored archive."""
    if "working_sets" not in scope:
        return (Extraction.load_long if study == LEARNING else Extraction.load)(
            spark, data_dir, **scope
        ).dataset()
    if fixed_options := sorted(set(scope) - {"working_sets", "launches"}):
        raise ValueError(
            f"{fixed_options} were settled when the working sets were written"
        )
    df = Store(spark, scope["working_sets"]).read(study_table(WORKING_SET, study))
    return (
        df
        if scope.get("launches") is None
        else df.filter(F.col("launch_id").isin(list(scope["launches"])))
    )


def run_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    study: Study,
    reports: Mapping[Table, Callable[[DataFrame], DataFrame]],
    scope: Mapping,
) -> DataFrame:
    """Score the dataset once, then write the study's rows, filter counts and reports in a single commit."""
    dataset = materialize(
        study.project(load_source_rows(spark, data_dir, study.name, scope))
    )
    study_df = dataset.filter(study.admits())
    tables = dict(
        zip(
            reports,
            map_concurrently(
                spark, lambda build_report: build_report(study_df), reports.values()
            ),
        )
    )
    store = Store(spark, out_dir)
    store_study(
        store,
        study.name,
        study_df,
        {FILTER_ATTRITION: count_filter_attrition(dataset, study), **tables},
    )
    return store.read(study_table(STUDY_ROWS, study.name))


def store_study(
    store: Store, study: str, study_df: DataFrame, reports: Mapping[Table, DataFrame]
) -> None:
    """Commit a study's reports along with the tables queried by ``read_launch_rows`` and ``read_object_rows``."""
    object_counts = study_df.groupBy("norad_cat_id", "launch_id").agg(
        F.count("*").alias("n_rows")
    )
    tables = {STUDY_ROWS: study_df, STUDY_OBJECTS: object_counts, **reports}
    store.commit({study_table(table, study): df for table, df in tables.items()})


def read_launch_rows(store: Store, study: str, launch_id: str) -> DataFrame:
    """Read one launch's rows from a stored study, scanning only that launch's shard."""
    return store.read(study_table(STUDY_ROWS, study), launch_id=launch_id).orderBy(
        *EPOCH_KEY
    )


def read_object_rows(
    store: Store, study: str, norad_cat_id: int | None = None
) -> DataFrame:
    """Read one object's rows from a stored study in epoch order. Defaults to the object with the most rows."""
    filters = {} if norad_cat_id is None else {"norad_cat_id": norad_cat_id}
    row = (
        store.read(study_table(STUDY_OBJECTS, study), **filters)
        .orderBy(F.desc("n_rows"), "norad_cat_id")
        .first()
    )
    if row is None:
        return store.read(study_table(STUDY_ROWS, study)).filter(F.lit(False))
    return read_launch_rows(store, study, row.launch_id).filter(
        F.col("norad_cat_id") == row.norad_cat_id
    )
