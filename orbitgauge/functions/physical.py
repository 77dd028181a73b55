"""Quantities derived from an object's catalog entry or position."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orbitgauge.functions.columns import vector_length

# Maps each count column to its part abbreviation in a shape string such as "Box + 2 Pan + 1 Dish".
APPENDAGES = {"antennas": "Ant", "pannels": "Pan", "rods": "Rod"}


def appendage_count(part: str, *, many_digits: bool = False) -> Column:
    """Extract the count from the first "+ <digit> <part>" in ``shape``, or 0; "+ 12 Ant" requires ``many_digits``."""
    count_pattern = r"\d+" if many_digits else r"\d"
    count_str = F.regexp_extract("shape", rf"\+ ({count_pattern}) \Q{part}\E", 1)
    return F.coalesce(F.nullif(count_str, F.lit("")).try_cast("int"), F.lit(0))


def box_volume() -> Column:
    """Return the body's bounding box volume in cubic metres, regardless of its shape."""
    return F.col("height") * F.col("width") * F.col("depth")


def orbital_radius() -> Column:
    """Return the distance in km from the Earth's centre (not altitude)."""
    return vector_length(["actualx", "actualy", "actualz"])
