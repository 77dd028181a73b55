"""Row filters and column projections for the three studies.

Filters are applied after pairing, so an excluded row is still the next row's predecessor. Errors are in
km, gaps are in seconds, and a null value fails any filter on its column.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitgauge.functions.columns import all_of
from orbitgauge.functions.physical import orbital_radius
from orbitgauge.operators.tabulation import tabulate
from orbitgauge.schemas import ATTRIBUTES, DERIVED_COLUMNS, MEASURES

# Limits of normal tracking: larger errors indicate a manoeuvre or misattributed track, and longer gaps an outage.
OUTLIER_KM = 5
OUTAGE_SECONDS = 150_000

_IDENTITY_COLUMNS = (
    "launch_id",
    *(name for name in ATTRIBUTES if name != "vimpelid"),
    *DERIVED_COLUMNS,
    "norad_cat_id",
    "epoch",
)


class Study(ABC):
    name: ClassVar[str]
    columns: ClassVar[tuple[str, ...]]

    @abstractmethod
    def tests(self) -> list[Column]:
        """Return the filter conditions that a row must meet, in reporting order."""

    def admits(self) -> Column:
        return all_of(self.tests())

    def project(self, dataset: DataFrame) -> DataFrame:
        """Select the study's columns; ``alt`` is the orbital radius."""
        return dataset.withColumn("alt", orbital_radius()).selectExpr(*self.columns)

    def rows(self, dataset: DataFrame) -> DataFrame:
        return self.project(dataset).filter(self.admits())


@dataclass(frozen=True)
class ShortGapStudy(Study):
    """Study of satellites with short gaps between consecutive observations."""

    name = "short_gap"
    columns = (*_IDENTITY_COLUMNS, "deltat", *MEASURES)

    max_error: float = OUTLIER_KM
    max_gap: float = 10_000

    def tests(self) -> list[Column]:
        return [
            F.col("overallcovariance") < self.max_error,
            F.col("deltat") < self.max_gap,
        ]


@dataclass(frozen=True)
class DragStudy(Study):
    """Study of error as a function of the drag term, eccentricity and orbital radius."""

    name = "drag"
    columns = (
        *_IDENTITY_COLUMNS,
        "object_name",
        "eccentricity",
        "bstar",
        "deltat",
        *MEASURES,
        "alt",
    )

    min_gap: float = 1
    max_gap: float = OUTAGE_SECONDS
    max_error: float = 10
    min_bstar: float = 0
    min_mass: float = 0.1

    def tests(self) -> list[Column]:
        return [
            F.col("deltat") > self.min_gap,
            F.col("deltat") < self.max_gap,
            F.col("overallcovariance") < self.max_error,
            F.col("bstar") > self.min_bstar,
            F.col("mass") > self.min_mass,
        ]


@dataclass(frozen=True)
class SizeStudy(Study):
    """Study of error as a function of mass, volume and cross section for box-shaped satellites."""

    name = "size"
    columns = (
        *_IDENTITY_COLUMNS,
        "eccentricity",
        "bstar",
        "inclination",
        "apoapsis",
        "periapsis",
        "deltat",
        *MEASURES,
        "alt",
    )

    min_gap: float = 1
    max_gap: float = OUTAGE_SECONDS
    max_error: float = OUTLIER_KM
    min_area: float = 0.00009999
    min_bstar: float = 0
    max_bstar: float = 0.007

    def tests(self) -> list[Column]:
        return [
            F.col("deltat") > self.min_gap,
            F.col("deltat") < self.max_gap,
            F.col("overallcovariance") < self.max_error,
            F.col("xsectavg") > self.min_area,
            F.col("bstar") > self.min_bstar,
            F.col("bstar") < self.max_bstar,
            F.col("width").isNotNull(),
        ]


def count_filter_attrition(dataset: DataFrame, *studies: Study) -> DataFrame:
    """Count the rows before and after each filter of each study in a single pass."""
    steps = []
    for study in studies:
        conditions = study.tests()
        row_counts = [
            F.count_if(all_of(conditions[:count]))
            for count in range(len(conditions) + 1)
        ]
        steps += [
            {
                "study": study.name,
                "step": step,
                "rows_in": row_counts[step - 1],
                "rows_out": row_counts[step],
            }
            for step in range(1, len(row_counts))
        ]
    return tabulate(dataset, steps)
