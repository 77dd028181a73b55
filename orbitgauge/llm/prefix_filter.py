"""Generate cross-group candidate pairs for a Jaccard similarity join without comparing all pairs.

Implements the prefix and positional filters of Xiao et al., *Efficient Similarity Joins for Near
Duplicate Detection* (2008). Shingles are ordered from rare to common. If two sets are similar, then
in both, the suffix starting at their rarest shared shingle is at least as long as the required
overlap. Only each set's rarest shingles therefore need to be joined, which usually excludes boilerplate.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitgauge.llm.tasks import checkpoint_to_storage
from orbitgauge.operators.joins import LookupTable


def find_candidate_pairs(sets_df: DataFrame, percent: int) -> DataFrame:
    """Return distinct ``(high, low)`` candidates, including every cross-group pair that meets the threshold.

    ``sets_df`` must have ``doc_id``, ``group`` and ``shingles`` columns.
    """
    shingles_df = sets_df.select(
        "doc_id", "group", F.size("shingles").cast("long").alias("size"), "shingles"
    )
    shingles_df = shingles_df.select(
        "doc_id", "group", "size", F.explode("shingles").alias("shingle")
    )
    # A shingle unique to one set is first in rarity order and cannot produce a pair, so it need not be ranked.
    shared_shingles = LookupTable(
        shingles_df.groupBy("shingle")
        .agg(F.count("*").alias("sets"))
        .filter("sets > 1")
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("doc_id", "size").orderBy(F.desc("sets"), "shingle")
    )
    prefixes_df = checkpoint_to_storage(
        shared_shingles.join(shingles_df, ["shingle"], spread_by="doc_id")
        .select(
            "shingle",
            "doc_id",
            "group",
            "size",
            suffix_length.cast("long").alias("remaining"),
        )
        .filter(f"100 * remaining >= {percent} * size")
    )

    cross_group_shingles = LookupTable(
        prefixes_df.groupBy("shingle", "group")
        .count()
        .groupBy("shingle")
        .agg(
            F.max(F.struct("count", "group"))["group"].alias("largest"),
            F.count("*").alias("groups"),
        )
        .filter("groups > 1")
    )
    prefixes_df = cross_group_shingles.join(
        prefixes_df, ["shingle"], spread_by="doc_id"
    )
    # Index each shingle's largest group under join key lane = 1, which only other groups probe, to avoid pairs within it.
    index_df = prefixes_df.filter(
        f"{100 + percent} * remaining >= {2 * percent} * size"
    ).selectExpr(
        "shingle",
        "int(group = largest) AS lane",
        *(
            f"{name} AS other_{name}"
            for name in ("doc_id", "group", "size", "remaining")
        ),
    )
    probe_df = prefixes_df.withColumn(
        "lane", F.expr("explode(if(group = largest, array(0), array(0, 1)))")
    )
    return (
        LookupTable(index_df)
        .join(probe_df, ["shingle", "lane"], spread_by="doc_id")
        .filter("group != other_group AND other_size <= size")
        .filter(
            f"{100 + percent} * least(remaining, other_remaining) >= {percent} * (size + other_size)"
        )
        .selectExpr(
            "greatest(doc_id, other_doc_id) AS high",
            "least(doc_id, other_doc_id) AS low",
        )
        .distinct()
    )
