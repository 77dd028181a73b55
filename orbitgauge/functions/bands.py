"""Named size ranges. Bounds are exclusive, and bands may overlap or leave gaps."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Band:
    name: str
    lower: float | None
    upper: float | None
    group: str | None = None

    def holds(self, column: str) -> Column:
        """Return whether the column's value is within the band; false for null."""
        bounds = ((">", self.lower), ("<", self.upper))
        predicates = [
            f"{column} {op} double('{bound}')"
            for op, bound in bounds
            if bound is not None
        ]
        return F.expr(" AND ".join([f"{column} IS NOT NULL", *predicates]))


@dataclass(frozen=True)
class SizeBands:
    """Bands used in the size study: mass in kg, volume in m^3, mean cross section in m^2.

    Satellite-level and row-level classification use slightly different bounds. Bounds include a small
    tolerance so that a standard size, such as a 0.1 m cube, stays in its band despite rounding error.
    """

    satellite_mass: Sequence[Band] = (
        Band("pico", None, 1.1),
        Band("nano", 1, 11),
        Band("micro", 10, 101),
        Band("mini", 100, 500),
    )
    row_mass: Sequence[Band] = (
        Band("pico", None, 1.01),
        Band("nano", 1, 11),
        Band("micro", 10, 101),
        Band("mini", 100, 500),
    )
    satellite_volume: Sequence[Band] = (
        Band("pocket", None, 0.0001250000001, "small"),
        Band("1u", 0.0001251, 0.001000001, "small"),
        Band("2u", 0.0011, 0.00200001, "small"),
        Band("3u", 0.0021, 0.003000001, "3u"),
        Band("6u", 0.0031, 0.006000001, "big"),
        Band("12u", 0.0061, 0.012000001, "big"),
        Band("16u", 0.0121, 0.016000001, "big"),
        Band("27u", 0.0161, 0.02700001, "big"),
        Band("large1", 0.0271, 0.200001, "big"),
        Band("large2", 0.21, 0.40001, "big"),
        Band("large3", 0.41, 1.000001, "big"),
    )
    row_volume: Sequence[Band] = (
        Band("small", None, 0.00200001),
        Band("3u", 0.0021, 0.00300001),
        Band("big", 0.0031, 1),
    )
    satellite_area: Sequence[Band] = (
        Band("small", None, 0.1, "area"),
        Band("medium", 0.1000001, 0.5, "area"),
        Band("large", 0.5000001, 2.0, "area"),
        Band("small1", None, 0.015, "subarea"),
        Band("small2", 0.014, 0.075, "subarea"),
        Band("small3", 0.074, 0.1, "subarea"),
    )
    row_area: Sequence[Band] = (
        Band("small", None, 0.099999),
        Band("medium", 0.1000001, 0.5),
        Band("large", 0.5000001, 2.8),
    )
    row_subarea: Sequence[Band] = (
        Band("small1", None, 0.015),
        Band("small2", 0.014, 0.075),
        Band("small3", 0.074, 0.099999),
    )
    cohorts: Sequence[Band] = (
        Band("old", None, 40000),
        Band("middle", 40000, 46000),
        Band("recent", 46000, 52000),
    )
