"""Deduplicate element set histories, pair each set with its predecessor and validate TLE lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitgauge.functions import lines
from orbitgauge.functions.columns import prevent_inlining
from orbitgauge.functions.times import from_unix_micros, seconds_between, unix_seconds
from orbitgauge.operators.ordering import GroupSelection, with_previous
from orbitgauge.operators.picking import first_per_key

EPOCH_KEY = ("norad_cat_id", "epoch")

# The element set columns required for pairing and scoring.
SET_COLUMNS = ("gp_id", *EPOCH_KEY, "tle_line1", "tle_line2")

# Maps each lag column of a pair to its source column in the previous set.
_PREDECESSOR_COLUMNS = {
    "previous_gp_id": "gp_id",
    "previous_epoch": "epoch",
    "previous_elements": "elements",
    "tle_line1min1": "tle_line1",
    "tle_line2min1": "tle_line2",
}


def deduplicate_by_epoch(element_sets: DataFrame) -> DataFrame:
    """Keep the set with the lowest ``gp_id`` for each object and epoch."""
    return first_per_key(element_sets, EPOCH_KEY, ["gp_id"])


def pair_sets(
    element_sets: DataFrame,
    *,
    history: Sequence[str] = ("norad_cat_id",),
    tiebreak: Sequence[str] = ("gp_id",),
    wanted: GroupSelection | None = None,
    keep_first: bool = False,
) -> DataFrame:
    """Deduplicate sets by epoch and pair each with its predecessor, even if the predecessor is malformed.

    Adds the predecessor's ID, epoch and TLE lines, the decoded ``elements`` and ``previous_elements``,
    and ``deltat``, the gap in seconds. Lines are decoded once, before the shuffle; a job that does
    not select them shuffles eight numbers per set instead of the raw text.

    Args:
        history: The key columns that identify a history.
        tiebreak: Among sets with the same epoch, the one that sorts first by these columns is kept.
            Sets without a ``gp_id`` can use their TLE lines.
        wanted: The histories to pair, and any data to join to their pairs.
        keep_first: Also return each history's first set, with a null predecessor.
    """
    decoded_columns = {"elements": lines.decode()}
    lag_columns = {
        name: source
        for name, source in _PREDECESSOR_COLUMNS.items()
        if source in [*element_sets.columns, *decoded_columns]
    }
    pairs = with_previous(
        element_sets,
        history,
        "epoch",
        lag_columns,
        tiebreak=tiebreak,
        wanted=wanted,
        derived=decoded_columns,
    )
    if not keep_first:
        pairs = pairs.filter("previous_epoch IS NOT NULL")
    return pairs.withColumn("deltat", seconds_between("previous_epoch", "epoch"))


def deduplicate_sets(element_sets: DataFrame) -> DataFrame:
    """Return the identifiers and TLE lines of each set, with duplicates removed."""
    return element_sets.select(*SET_COLUMNS).distinct()


def decode_sets(element_sets: DataFrame) -> DataFrame:
    """Decode all TLE fields into one row per set; the fields are null unless ``well_formed`` is true."""
    return (
        deduplicate_sets(element_sets)
        .withColumn("elements", lines.decode(fields=lines.ALL_FIELDS))
        .select(
            "gp_id",
            "norad_cat_id",
            F.col("elements").isNotNull().alias("well_formed"),
            from_unix_micros(F.col("elements.epoch_micros")).alias("line_epoch"),
            "elements.*",
        )
        .drop("epoch_micros")
    )


def find_line_problems(element_sets: DataFrame) -> DataFrame:
    """Return the distinct sets that fail TLE validation, with their lines and most severe ``problem``."""
    checked_sets = element_sets.select(*SET_COLUMNS).withColumn(
        "elements", prevent_inlining(lines.decode(fields=["epoch_micros"]))
    )
    for line_column in ("tle_line1", "tle_line2"):
        checked_sets = checked_sets.withColumn(
            "cut", F.substring(line_column, 1, lines.LINE_LENGTH)
        )
        checked_sets = checked_sets.withColumn(
            f"{line_column}_adds_up", prevent_inlining(lines.has_valid_checksum("cut"))
        )
    epoch_error = F.abs(
        from_unix_micros(F.col("elements.epoch_micros")) - F.col("epoch")
    )
    problem = (
        F.when(
            F.expr("coalesce(tle_line1, '') = '' OR coalesce(tle_line2, '') = ''"),
            "missing_line",
        )
        .when(F.col("elements").isNull(), "malformed")
        .when(F.expr("NOT (tle_line1_adds_up AND tle_line2_adds_up)"), "bad_checksum")
        .when(
            epoch_error > F.expr(f"INTERVAL {lines.MICROS_PER_TICK} MICROSECONDS"),
            "epoch_mismatch",
        )
    )
    return (
        checked_sets.select(*SET_COLUMNS, problem.alias("problem"))
        .filter("problem IS NOT NULL")
        .distinct()
    )


def sessionize_tracking(element_sets: DataFrame, outage_seconds: int) -> DataFrame:
    """Split each history at gaps of at least ``outage_seconds`` and return one row per session.

    Epochs are first aggregated into time buckets of ``outage_seconds``, since no outage fits inside
    one bucket. The size of each object's window then scales with its time span, not its row count.
    """
    time_buckets = element_sets.groupBy(
        "norad_cat_id", F.floor(unix_seconds("epoch") / outage_seconds).alias("stretch")
    ).agg(
        F.min("epoch").alias("first"),
        F.max("epoch").alias("last"),
        F.count_distinct("epoch").alias("epochs"),
    )
    object_window = Window.partitionBy("norad_cat_id").orderBy("stretch")
    is_session_start = F.col("before").isNull() | (
        seconds_between("before", "first") >= outage_seconds
    )
    return (
        time_buckets.withColumn("before", F.lag("last").over(object_window))
        .withColumn("spell", F.count_if(is_session_start).over(object_window))
        .groupBy("norad_cat_id", "spell")
        .agg(
            F.min("first").alias("first_epoch"),
            F.max("last").alias("last_epoch"),
            F.sum("epochs").alias("epochs"),
            F.min_by("before", "stretch").alias("before"),
        )
        .withColumn(
            "mean_gap",
            F.try_divide(
                seconds_between("first_epoch", "last_epoch"), F.col("epochs") - 1
            ),
        )
        .withColumn("outage_before", seconds_between("before", "first_epoch"))
        .drop("before")
    )
