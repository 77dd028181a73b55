"""Diagnose why requested objects produced fewer residuals than expected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitgauge.operators.extraction import Extraction
from orbitgauge.operators.joins import LookupTable
from orbitgauge.operators.residuals import score_pairs
from orbitgauge.orbit.constants import Status
from orbitgauge.sources.scratch import materialize


def find_failed_objects(extraction: Extraction) -> DataFrame:
    """Find requested objects with no element sets, a single epoch or a failed pair, one row per launch and object."""
    history_stats = (
        score_pairs(extraction.pairs(keep_first=True), deep_space=extraction.deep_space)
        .groupBy("norad_cat_id")
        .agg(
            F.count("*").alias("epochs"),
            F.expr(
                f"count_if(previous_epoch IS NOT NULL AND status != {Status.OK}) AS failed_pairs"
            ),
        )
    )
    reason_sql = """CASE WHEN epochs = 0 THEN 'no_data' WHEN epochs = 1 THEN 'single_epoch'
        WHEN failed_pairs > 0 THEN 'propagation_error' END AS reason"""
    return (
        extraction.members.table.join(history_stats, "norad_cat_id", "left")
        .fillna(0, ["epochs", "failed_pairs"])
        .selectExpr("launch_id", "norad_cat_id", reason_sql, "epochs", "failed_pairs")
        .filter("reason IS NOT NULL")
    )


def find_designator_mismatches(extraction: Extraction) -> DataFrame:
    """Find objects with pairs whose designator is missing, unknown in the launch, or assigned to another of its objects."""
    catalog_entries = extraction.catalog().selectExpr(
        "launch_id", "cosparid AS object_id", "satno AS norad_cat_id"
    )
    object_designators = catalog_entries.distinct().withColumn("own", F.lit(True))
    launch_designators = (
        catalog_entries.select("launch_id", "object_id")
        .distinct()
        .withColumn("in_launch", F.lit(True))
    )
    match_type = F.expr(
        """CASE WHEN object_id IS NULL THEN 'missing' WHEN own THEN 'own'
        WHEN in_launch THEN 'sibling' ELSE 'unmatched' END"""
    )
    pair_counts = materialize(
        extraction.pairs()
        .groupBy("norad_cat_id", "object_id")
        .agg(F.count("*").alias("n"))
        .join(extraction.members.table, "norad_cat_id")
        .join(object_designators, catalog_entries.columns, "left")
    )
    return (
        LookupTable(launch_designators)
        .join(pair_counts, ["launch_id", "object_id"], "left", spread_by="norad_cat_id")
        .withColumn("kind", match_type)
        .groupBy("launch_id", "norad_cat_id")
        .agg(
            F.sum("n").alias("pairs"),
            *(
                F.expr(f"sum(if(kind = '{name}', n, 0)) AS {name}_pairs")
                for name in ("own", "sibling", "unmatched", "missing")
            ),
        )
        .filter("own_pairs < pairs")
    )
