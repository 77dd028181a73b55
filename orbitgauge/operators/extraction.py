"""Extract payload residuals and the wide study dataset for a list of launches."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitgauge.functions.times import epoch_within, truncate_to_day
from orbitgauge.operators import catalog
from orbitgauge.operators.history import pair_sets
from orbitgauge.operators.joins import LookupTable
from orbitgauge.operators.ordering import GroupSelection
from orbitgauge.operators.picking import last_per_key
from orbitgauge.operators.residuals import score_pairs, drop_failed_objects
from orbitgauge.operators.slicing import GROUP_ROWS, group_sizes
from orbitgauge.schemas import (
    ATTRIBUTES,
    DERIVED_COLUMNS,
    INPUT_TABLES,
    RESIDUAL_HISTORY,
)
from orbitgauge.session import map_concurrently
from orbitgauge.sources.scratch import materialize
from orbitgauge.sources.tables import read_table

# The studies cover one year; model training and the data dictionary use a longer window.
STUDY_START = "2022-01-01"
STUDY_END = "2023-01-01"
LONG_START = "2016-01-01"

CANONICAL_ORDER = ("launch_position", "norad_cat_id", "epoch")
DATASET_COLUMNS = (
    "launch_id",
    *ATTRIBUTES,
    *DERIVED_COLUMNS,
    *(
        name
        for name in RESIDUAL_HISTORY.names
        if name not in ("launch_id", "object_id")
    ),
)
_DESIGNATOR_KEY = ("launch_id", "cosparid")


def pair_within(start: Column, end: Column) -> Column:
    """Check that both epochs of a pair are in the window, equivalent to filtering the sets before pairing."""
    return (F.col("previous_epoch") > truncate_to_day(start)) & (
        F.col("epoch") < truncate_to_day(end)
    )


def read_selection(
    spark: SparkSession,
    data_dir: str,
    launches: Sequence[str] | None,
    ignored: Sequence[int] | None,
) -> tuple[DataFrame, DataFrame]:
    """Return the launch list and ignored objects from the given values, falling back to the stored tables."""

    def read_or_create_df(table_name: str, rows: list | None) -> DataFrame:
        return (
            read_table(spark, data_dir, table_name)
            if rows is None
            else spark.createDataFrame(rows, INPUT_TABLES[table_name])
        )

    return (
        read_or_create_df("launch_list", launches and list(enumerate(launches))),
        read_or_create_df(
            "ignored_objects",
            ignored and [(norad_cat_id, None) for norad_cat_id in ignored],
        ),
    )


def get_listed_payloads(payloads: DataFrame, launch_list: DataFrame) -> DataFrame:
    """Return the payloads of the listed launches, with each launch's first and last position in the list."""
    return LookupTable(catalog.deduplicate_launch_list(launch_list)).join(
        payloads, ["launch_id"], spread_by="satno"
    )


def join_catalog(
    residuals: DataFrame,
    listed_payloads: DataFrame,
    ignored_objects: DataFrame,
    histories: DataFrame | None = None,
) -> DataFrame:
    """Join stored residuals to the output of ``get_listed_payloads`` using the rules of ``Extraction.dataset``.

    Matches are resolved on each history's distinct designators, so the residuals need only one join.

    Args:
        histories: For residuals without a ``launch_id``, maps each object to its history key columns.
    """
    residuals = residuals.withColumnRenamed("object_id", "cosparid")
    object_launches = _assign_objects_to_launches(listed_payloads, ignored_objects)
    history_keys = (
        ["norad_cat_id", "launch_id"] if histories is None else histories.columns
    )
    if histories is not None:
        object_launches = object_launches.join(histories, "norad_cat_id")
    designators = residuals.select(*history_keys, "cosparid").distinct()
    catalog_lookup = LookupTable(
        designators.join(object_launches, history_keys).join(
            _get_latest_entries(listed_payloads), list(_DESIGNATOR_KEY)
        )
    )
    return catalog_lookup.join(residuals, designators.columns, spread_by="epoch")


def _assign_objects_to_launches(
    listed_payloads: DataFrame, ignored_objects: DataFrame
) -> DataFrame:
    return (
        listed_payloads.groupBy(F.col("satno").alias("norad_cat_id"))
        .agg(F.max_by("launch_id", "last_position").alias("launch_id"))
        .join(ignored_objects, "norad_cat_id", "left_anti")
    )


def _get_latest_entries(listed_payloads: DataFrame) -> DataFrame:
    return last_per_key(
        listed_payloads.drop("last_position"), _DESIGNATOR_KEY, ["entry_id"]
    )


@dataclass(frozen=True)
class Extraction:
    """The payloads of the selected launches and their element sets with ``start < epoch < end``.

    Attributes:
        start, end: Window bounds, truncated to midnight. The filter is applied before pairing, so each
            object's first set in the window is not scored.
        deep_space: Score high orbits with the full model instead of flagging them.
        strict: Drop every object that has a failed pair.
    """

    element_sets: DataFrame
    space_objects: DataFrame
    launch_list: DataFrame
    ignored_objects: DataFrame
    start: str | date = STUDY_START
    end: str | date = STUDY_END
    deep_space: bool = False
    strict: bool = False

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        data_dir: str,
        *,
        launches: Sequence[str] | None = None,
        ignored: Sequence[int] | None = None,
        **settings,
    ) -> "Extraction":
        """Read the four input tables; ``launches`` and ``ignored`` override the corresponding tables if given."""
        archive_tables = (
            read_table(spark, data_dir, name)
            for name in ("element_sets", "space_objects")
        )
        return cls(
            *archive_tables,
            *read_selection(spark, data_dir, launches, ignored),
            **settings,
        )

    @classmethod
    def load_long(
        cls,
        spark: SparkSession,
        data_dir: str,
        *,
        start: str | date = LONG_START,
        **scope,
    ) -> "Extraction":
        """Call ``load`` with ``start`` defaulting to ``LONG_START``."""
        return cls.load(spark, data_dir, start=start, **scope)

    def catalog(self) -> DataFrame:
        """Return all payload entries of the listed launches, including ignored objects, with derived columns."""
        return self._listed.select(*self.space_objects.columns, *DERIVED_COLUMNS)

    def launches(self) -> DataFrame:
        return catalog.deduplicate_launch_list(self.launch_list)

    @cached_property
    def members(self) -> LookupTable:
        """The distinct ``(launch_id, norad_cat_id)`` keys to extract histories for."""
        return LookupTable(
            catalog.get_launch_members(self.catalog(), self.ignored_objects)
        )

    def pairs(self, *, keep_first: bool = False) -> DataFrame:
        """Return each selected object's unscored pairs once, even if it is listed under multiple launches."""
        return pair_sets(
            self._sets(), wanted=GroupSelection(self._objects()), keep_first=keep_first
        )

    def residuals(self) -> DataFrame:
        """Return one row per launch, object and epoch; an object listed under two launches appears in both."""
        pairs = pair_sets(
            self._sets(),
            wanted=GroupSelection(self._objects(), details=self.members.table),
        )
        return self._score(pairs).selectExpr(*RESIDUAL_HISTORY.names)

    def dataset(self, *, scored: bool = True) -> DataFrame:
        """Join each pair to its catalog entry by designator, returning one row per object and epoch.

        An object listed under multiple launches is assigned to the last one listed. Within that launch,
        the set's ``object_id`` must match an entry's ``cosparid``, so a pair with an unknown designator
        is dropped and a pair with another payload's designator gets that payload's properties. If entries
        share a designator, the latest is used. Sorting by ``CANONICAL_ORDER`` gives launch list order.

        Args:
            scored: If false, skip the orbit model and omit the status and measure columns.
        """
        tables = (
            _assign_objects_to_launches(self._listed, self.ignored_objects),
            _get_latest_entries(self._listed),
        )
        object_launches, entries = map_concurrently(
            self._listed.sparkSession, LookupTable, tables
        )
        element_sets = self._sets().withColumnRenamed("object_id", "cosparid")
        if entries.small or self.strict:
            pairs = pair_sets(element_sets, wanted=GroupSelection(object_launches))
            pairs = self._score(pairs) if scored or self.strict else pairs
            return entries.join(pairs, _DESIGNATOR_KEY, spread_by="epoch")

        # Resolve a large catalog against each object's designators so the join can reuse the shuffle
        # by object. The same row counts identify which histories need slicing.
        designator_counts = materialize(
            group_sizes(element_sets, ["norad_cat_id", "cosparid"]).join(
                object_launches.table, "norad_cat_id"
            )
        )
        history_sizes = designator_counts.groupBy("norad_cat_id").agg(
            F.sum(GROUP_ROWS).alias(GROUP_ROWS)
        )
        details = materialize(
            designator_counts.drop(GROUP_ROWS)
            .join(entries.table, list(_DESIGNATOR_KEY))
            .drop("launch_id")
        )
        pairs = pair_sets(
            element_sets,
            wanted=GroupSelection(
                object_launches, details=details, sizes=history_sizes
            ),
        )
        return self._score(pairs) if scored else pairs

    @cached_property
    def _listed(self) -> DataFrame:
        return get_listed_payloads(
            catalog.with_derived_properties(catalog.payloads(self.space_objects)),
            self.launch_list,
        )

    def _objects(self) -> LookupTable:
        return LookupTable(self.members.table.select("norad_cat_id").distinct())

    def _sets(self) -> DataFrame:
        return self.element_sets.filter(
            epoch_within(F.lit(str(self.start)), F.lit(str(self.end)))
        )

    def _score(self, pairs: DataFrame) -> DataFrame:
        scored_pairs = score_pairs(pairs, deep_space=self.deep_space)
        return drop_failed_objects(scored_pairs) if self.strict else scored_pairs
