"""Arithmetic on UTC ``TIMESTAMP_NTZ`` values, exact to the microsecond in any session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIX_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# An element set is late if it was published more than this many hours after its epoch.
LATE_AFTER_HOURS = 48


def seconds_between(start: str, end: str) -> Column:
    """Return the fractional seconds elapsed between two timestamp columns."""
    return F.expr(f"CAST(CAST({end} - {start} AS DECIMAL(18, 6)) AS DOUBLE)")


def unix_seconds(column: str) -> Column:
    """Convert a timestamp column to fractional seconds since the Unix epoch."""
    return seconds_between(_UNIX_EPOCH, column)


def from_unix_micros(micros: Column) -> Column:
    return F.expr(_UNIX_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * micros


def previous_epoch() -> Column:
    """Derive the epoch of the earlier element set in a stored pair from ``epoch`` and ``deltat``."""
    return F.expr("epoch - INTERVAL '0.000001' SECOND * bigint(round(deltat * 1e6))")


def truncate_to_day(column: Column) -> Column:
    """Truncate a date or timestamp to the start of its day."""
    return column.cast("date").cast("timestamp_ntz")


def epoch_within(start: Column, end: Column) -> Column:
    """Return whether ``epoch`` is strictly between two bounds, both truncated to midnight."""
    return (F.col("epoch") > truncate_to_day(start)) & (
        F.col("epoch") < truncate_to_day(end)
    )


def is_late(hours: int = LATE_AFTER_HOURS) -> Column:
    """Return whether an element set was published late; false if its publication time is null."""
    return F.expr(f"(creation_date > epoch + INTERVAL {hours} HOURS) IS TRUE")
