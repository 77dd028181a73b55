"""Connected components of tracking numbers.

The algorithm alternates the large-star and small-star steps of Kiveris et al., *Connected Components
in MapReduce and Beyond* (2014), which flatten a chain of any length in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitgauge.operators.joins import LookupTable
from orbitgauge.sources.scratch import materialize

# Placeholder values that do not identify an object.
PLACEHOLDER_DESIGNATORS = ("", "UNKNOWN")


def find_identity_groups(element_sets: DataFrame) -> DataFrame:
    """Group tracking numbers by shared designators, labelling each with its group's lowest number and size."""
    id_pairs = materialize(element_sets.select("norad_cat_id", "object_id").distinct())
    valid_pairs = id_pairs.filter(~F.col("object_id").isin(*PLACEHOLDER_DESIGNATORS))
    # Linking a designator's tracking numbers to the lowest one connects them without generating all pairs.
    designator_stats = valid_pairs.groupBy("object_id").agg(
        F.min("norad_cat_id").alias("low"), F.count("*").alias("carriers")
    )
    edges = LookupTable(designator_stats.filter("carriers > 1")).join(
        valid_pairs, ["object_id"], spread_by="norad_cat_id"
    )

    roots = find_connected_components(
        edges.selectExpr("norad_cat_id AS high", "low")
    ).toDF("norad_cat_id", "group_id")
    component_sizes = LookupTable(
        roots.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    )
    assignments = (
        id_pairs.select("norad_cat_id")
        .distinct()
        .join(roots, "norad_cat_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "norad_cat_id"))
    )
    assignments_with_sizes = component_sizes.join(
        assignments, ["group_id"], "left", spread_by="norad_cat_id"
    )
    return assignments_with_sizes.selectExpr(
        "norad_cat_id", "group_id", "coalesce(group_size, 1) AS group_size"
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given ``(high, low)`` edges with ``high >= low``, link each node directly to its component's minimum node."""
    while True:
        edges = materialize(edges.filter("high > low").distinct())
        bidirectional_edges = edges.selectExpr(
            "stack(2, high, low, low, high) AS (low, neighbour)"
        )
        nodes = LookupTable(
            bidirectional_edges.groupBy("low").agg(
                F.min("neighbour").alias("lowest"), F.count("*").alias("degree")
            )
        )
        # Every component is a star once no node with a lower neighbour has a degree above 1.
        if nodes.table.filter("lowest < low AND degree > 1").isEmpty():
            return edges
        edges = _small_star(materialize(_large_star(edges, nodes)))


def _large_star(edges: DataFrame, nodes: LookupTable) -> DataFrame:
    """Link each node's higher neighbours to the minimum of the node and its neighbours."""
    return nodes.join(edges, ["low"], spread_by="high").selectExpr(
        "high", "least(low, lowest) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to their minimum."""
    min_neighbours = LookupTable(
        edges.groupBy("high").agg(F.min("low").alias("lowest"))
    )
    relinked_edges = min_neighbours.join(edges, ["high"], spread_by="low").select(
        "low", "lowest"
    )
    return relinked_edges.union(min_neighbours.table).toDF("high", "low")
