"""Plan and size requests for a launch's residuals within a date window."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitgauge.functions.times import epoch_within, truncate_to_day
from orbitgauge.operators.extraction import pair_within
from orbitgauge.operators.history import pair_sets
from orbitgauge.operators.joins import LookupTable
from orbitgauge.operators.ordering import (
    GroupSelection,
    with_previous,
    with_running_max,
)
from orbitgauge.operators.picking import last_per_key
from orbitgauge.operators.residuals import score_pairs
from orbitgauge.sources.scratch import materialize

WINDOW_KEY = ["launch_id", "start_day", "end_day"]

# Window bounds are exclusive, so each day has two time slots: midnight and the rest of the day.
# Slots are numbered from year 1, and this bit width covers them through year 9999.
_SLOT_BITS = 23


def normalise_requests(requests: DataFrame) -> DataFrame:
    """Truncate request bounds to dates and treat a null ``force_regen`` as false."""
    return requests.selectExpr(
        "request_id",
        "launch_id",
        "date(window_start) AS start_day",
        "date(window_end) AS end_day",
        "force_regen IS TRUE AS forced",
    )


def plan_requests(requests: DataFrame) -> DataFrame:
    """Assign ``action`` and ``served_by`` to each request, assuming sequential processing from an empty store."""
    lag_columns = {
        "previous_id": "request_id",
        "previous_start": "start_day",
        "previous_end": "end_day",
    }
    action = """CASE WHEN previous_id IS NULL THEN 'new' WHEN forced THEN 'forced'
        WHEN start_day != previous_start OR end_day != previous_end THEN 'window_changed' ELSE 'reused' END"""
    planned = (
        with_previous(
            normalise_requests(requests), ["launch_id"], "request_id", lag_columns
        )
        .selectExpr("request_id", *WINDOW_KEY, f"{action} AS action")
        .withColumn(
            "served_by", F.when(F.col("action") != "reused", F.col("request_id"))
        )
    )
    return with_running_max(planned, ["launch_id"], "request_id", "served_by")


def launches_to_compute(requests: DataFrame, completed: DataFrame | None) -> DataFrame:
    """Return the latest request for each launch that is new, forced or has a different window in ``completed``."""
    latest = last_per_key(
        normalise_requests(requests),
        ["launch_id"],
        ["request_id"],
        forced=F.bool_or("forced"),
    )
    if completed is not None:
        stored = completed.select(*WINDOW_KEY, F.lit(True).alias("stored"))
        latest = latest.join(stored, WINDOW_KEY, "left").filter(
            "forced OR stored IS NULL"
        )
    return latest.select(*WINDOW_KEY, "request_id")


def compute_window_residuals(
    sets: DataFrame, members: DataFrame, windows: DataFrame
) -> DataFrame:
    """Return the scored pairs for each launch's objects within that launch's window.

    Each object is paired once, over the date range covering all its launches' windows. The overall
    date range is pushed down to the scan, and per-object range filters are applied before the sort.
    """
    object_windows = materialize(
        LookupTable(windows.select(*WINDOW_KEY)).join(
            members, ["launch_id"], spread_by="norad_cat_id"
        )
    )
    range_aggs = [F.min("start_day").alias("opens"), F.max("end_day").alias("closes")]
    sets_in_range = sets.filter(
        epoch_within(*(F.lit(day) for day in windows.agg(*range_aggs).first()))
    )
    object_ranges = LookupTable(object_windows.groupBy("norad_cat_id").agg(*range_aggs))
    pairs = pair_sets(
        sets_in_range,
        wanted=GroupSelection(
            object_ranges, epoch_within(F.col("opens"), F.col("closes")), object_windows
        ),
    )
    return score_pairs(pairs.filter(pair_within(F.col("start_day"), F.col("end_day"))))


def compute_request_sizes(
    requests: DataFrame, sets: DataFrame, members: DataFrame
) -> DataFrame:
    """For each request, count the objects in its launch and the objects and epochs within its window.

    Element sets are aggregated into running totals over each launch's calendar, which are looked up at
    both window bounds. An object has data in a window if its history overlaps the window, unless the
    window falls entirely within a single gap in that history.
    """
    normalised = normalise_requests(requests)
    members = materialize(members)
    calendar = materialize(_build_launch_calendar(sets, members))
    bounds = {
        "opening": _time_slot(F.col("start_day")),
        "closing": _time_slot(F.col("end_day")),
    }
    windows = materialize(normalised.select(*WINDOW_KEY).distinct().withColumns(bounds))
    valid_windows = windows.filter("opening < closing")

    window_stats = (
        _get_boundary_totals(valid_windows, calendar)
        .join(_count_spanning_gaps(valid_windows, calendar), WINDOW_KEY, "left")
        .filter("through.epochs > before.epochs")
        .selectExpr(
            *WINDOW_KEY,
            "through.started - before.ended - coalesce(absent, 0) AS objects_with_data",
            "through.epochs - before.epochs AS epochs",
            "before.next_epoch AS first_epoch",
            "through.last_epoch AS last_epoch",
        )
    )
    launch_sizes = LookupTable(
        members.groupBy("launch_id").agg(F.count("*").alias("objects"))
    )
    window_sizes = launch_sizes.join(
        windows, ["launch_id"], "left", spread_by="opening"
    ).join(window_stats, WINDOW_KEY, "left")
    return (
        LookupTable(window_sizes)
        .join(normalised, WINDOW_KEY, spread_by="request_id")
        .select(
            "request_id",
            "launch_id",
            "objects",
            "objects_with_data",
            "epochs",
            "first_epoch",
            "last_epoch",
        )
        .fillna(0, ["objects", "objects_with_data", "epochs"])
    )


def _time_slot(time: Column) -> Column:
    return 2 * F.datediff(time, F.lit("0001-01-01")) + (
        time > truncate_to_day(time)
    ).cast("int")


def _build_launch_calendar(sets: DataFrame, members: DataFrame) -> DataFrame:
    """Count objects and epochs by launch, time slot and the slot of each object's previous observation."""
    slot_window = Window.partitionBy("norad_cat_id").orderBy("slot")
    return (
        sets.groupBy("norad_cat_id", _time_slot(F.col("epoch")).alias("slot"))
        .agg(
            F.count_distinct("epoch").alias("epochs"),
            F.min("epoch").alias("first_epoch"),
            F.max("epoch").alias("last_epoch"),
        )
        .withColumns(
            {
                "previous_slot": F.lag("slot").over(slot_window),
                "next_slot": F.lead("slot").over(slot_window),
            }
        )
        .join(members, "norad_cat_id")
        .groupBy("launch_id", "slot", "previous_slot")
        .agg(
            F.count("*").alias("objects"),
            F.expr("count_if(next_slot IS NULL) AS ended"),
            *_epoch_aggregates(),
        )
    )


def _get_boundary_totals(windows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the launch's running totals ``before`` each window's first slot and ``through`` its last slot."""
    boundaries = windows.withColumn(
        "slot", F.expr("explode(array(opening, closing - 1))")
    )
    slots = (
        calendar.unionByName(
            boundaries.select("launch_id", "slot"), allowMissingColumns=True
        )
        .groupBy("launch_id", "slot")
        .agg(
            F.expr("sum(nvl2(previous_slot, 0, objects)) AS started"),
            F.sum("ended").alias("ended"),
            *_epoch_aggregates(),
        )
    )
    running_window = Window.partitionBy("launch_id").orderBy("slot")
    lookahead_window = (
        Window.partitionBy("launch_id")
        .orderBy(F.desc("slot"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = F.struct(
        *(
            F.zeroifnull(F.sum(name).over(running_window)).alias(name)
            for name in ("epochs", "started", "ended")
        ),
        F.max("last_epoch").over(running_window).alias("last_epoch"),
        F.min("first_epoch").over(lookahead_window).alias("next_epoch"),
    )
    return (
        boundaries.join(
            slots.select("launch_id", "slot", totals.alias("totals")),
            ["launch_id", "slot"],
        )
        .groupBy(*WINDOW_KEY)
        .agg(
            F.min_by("totals", "slot").alias("before"),
            F.max_by("totals", "slot").alias("through"),
        )
    )


def _count_spanning_gaps(windows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count the objects observed before and after each window but not within it (``absent``).

    This is a binned range join. Each gap is assigned to the smallest aligned bin of 2^level slots that
    contains it. That bin also contains any window inside the gap, so a window probes only one bin per level.
    """
    level_expr = "length(bin({} ^ {}))".format
    gaps = calendar.filter("previous_slot IS NOT NULL").withColumn(
        "level", F.expr(level_expr("previous_slot", "slot"))
    )
    probes = windows.withColumn(
        "level",
        F.expr(f"explode(sequence({level_expr('opening', 'closing')}, {_SLOT_BITS}))"),
    )
    return (
        probes.withColumn("stretch", F.expr("opening >> level"))
        .join(
            gaps.withColumn("stretch", F.expr("slot >> level")),
            ["launch_id", "level", "stretch"],
        )
        .filter("previous_slot <= opening AND slot >= closing")
        .groupBy(*WINDOW_KEY)
        .agg(F.sum("objects").alias("absent"))
    )


def _epoch_aggregates() -> list:
    return [
        F.sum("epochs").alias("epochs"),
        F.min("first_epoch").alias("first_epoch"),
        F.max("last_epoch").alias("last_epoch"),
    ]
