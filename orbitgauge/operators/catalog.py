"""Select, enrich and reconcile catalog entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitgauge.functions.physical import APPENDAGES, appendage_count, box_volume
from orbitgauge.operators.joins import LookupTable
from orbitgauge.operators.picking import last_per_key
from orbitgauge.schemas import ATTRIBUTES
from orbitgauge.sources.catalog_json import FETCH_KEY, flatten_objects

PAYLOAD_KEY = ["launch_id", "satno"]


def payloads(objects: DataFrame) -> DataFrame:
    """Filter to payloads with a known launch and a tracking number."""
    return objects.filter(
        "objectclass = 'Payload' AND satno >= 1 AND launch_id IS NOT NULL"
    )


def with_derived_properties(objects: DataFrame) -> DataFrame:
    appendage_counts = {
        name: appendage_count(part) for name, part in APPENDAGES.items()
    }
    return objects.withColumns({**appendage_counts, "volume": box_volume()})


def deduplicate_launch_list(launch_list: DataFrame) -> DataFrame:
    """Return one row per launch, with its first (``launch_position``) and last position in the list."""
    return (
        launch_list.filter("launch_id IS NOT NULL")
        .groupBy("launch_id")
        .agg(
            F.min("list_position").alias("launch_position"),
            F.max("list_position").alias("last_position"),
        )
    )


def get_launch_members(objects: DataFrame, ignored_ids: DataFrame) -> DataFrame:
    """Return the distinct ``(launch_id, norad_cat_id)`` pairs of payloads not listed in ``ignored_ids``."""
    members = payloads(objects).select(
        "launch_id", F.col("satno").alias("norad_cat_id")
    )
    return members.join(ignored_ids, "norad_cat_id", "left_anti").distinct()


def with_tracking_numbers(launches: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``satnos``, each launch's tracking numbers in ascending order, or an empty array if it has none."""
    tracking_numbers = catalog.groupBy("launch_id").agg(
        F.sort_array(F.collect_list("satno")).alias("satnos")
    )
    return launches.join(tracking_numbers, "launch_id", "left").withColumn(
        "satnos", F.coalesce("satnos", F.array())
    )


def get_latest_complete_fetches(audited_fetches: DataFrame) -> DataFrame:
    """Return the latest complete ``fetch_id`` for each fetched launch, or null if no fetch was complete."""
    return audited_fetches.groupBy("launch_id").agg(
        F.expr("max(fetch_id) FILTER (WHERE complete) AS fetch_id")
    )


def get_fetched_payloads(responses: DataFrame, audited_fetches: DataFrame) -> DataFrame:
    """Return the payloads from each launch's latest complete fetch.

    Pages are deduplicated by keeping the latest response. Objects that appear on multiple
    pages are deduplicated by keeping the last occurrence.
    """
    latest_fetches = audited_fetches.join(
        get_latest_complete_fetches(audited_fetches), FETCH_KEY
    )
    valid_responses = responses.filter("reason IS NULL").select(
        "page_id", *FETCH_KEY, "page_number", "reason", "objects"
    )
    pages = (
        LookupTable(latest_fetches.select(*FETCH_KEY, "total_pages"))
        .join(valid_responses, FETCH_KEY, spread_by="page_id")
        .filter("page_number BETWEEN 1 AND total_pages")
    )
    objects = flatten_objects(
        last_per_key(pages, ["launch_id", "page_number"], ["page_id"])
    )
    latest_payloads = last_per_key(
        payloads(objects), PAYLOAD_KEY, ["page_number", "position"]
    )
    return latest_payloads.select("launch_id", "fetch_id", *ATTRIBUTES)


def get_latest_payloads(objects: DataFrame) -> DataFrame:
    """Return the latest payload entry for each ``(launch_id, satno)``."""
    return last_per_key(payloads(objects), PAYLOAD_KEY, ["entry_id"]).select(
        "launch_id", *ATTRIBUTES
    )


def diff_catalog(
    existing: DataFrame, incoming: DataFrame, refreshed_launches: DataFrame
) -> DataFrame:
    """Label every payload in either catalog with the ``action`` that results from replacing the refreshed launches."""
    value_columns = [name for name in ATTRIBUTES if name not in PAYLOAD_KEY]
    action = F.expr(
        """CASE WHEN old IS NULL THEN 'inserted' WHEN new <=> old THEN 'unchanged'
        WHEN new IS NOT NULL THEN 'updated' WHEN refreshed THEN 'deleted' ELSE 'kept' END"""
    )
    old_entries = existing.select(*PAYLOAD_KEY, F.struct(*value_columns).alias("old"))
    new_entries = incoming.select(*PAYLOAD_KEY, F.struct(*value_columns).alias("new"))
    return (
        LookupTable(
            refreshed_launches.select("launch_id", F.lit(True).alias("refreshed"))
        )
        .join(
            old_entries.join(new_entries, PAYLOAD_KEY, "full"),
            ["launch_id"],
            "left",
            spread_by="satno",
        )
        .select(
            *PAYLOAD_KEY,
            F.coalesce("new", "old").alias("entry"),
            action.alias("action")
        )
        .select(*PAYLOAD_KEY, "entry.*", "action")
    )
