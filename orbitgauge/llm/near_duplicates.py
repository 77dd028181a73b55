"""Group near-duplicate documents into connected components by the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are linked first and reduced to one representative.
2. An LSH forest generates candidate pairs, and each is verified against the full sets.
3. Crowded regions of the forest are not paired exhaustively. If such a region still contains several
   groups, an exact prefix filter finds candidate pairs across them, and these are verified too.

As a result, there are no false-positive edges, and every similar pair that shares a region ends up in one group.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitgauge.llm.arrays import (
    slice_by_bytes,
    coalesce_batches,
    to_list_array,
    lengths_to_offsets,
    mix64,
)
from orbitgauge.llm.lsh_forest import ForestConfig, find_candidates
from orbitgauge.llm.prefix_filter import find_candidate_pairs
from orbitgauge.llm.shingles import compute_overlap_sizes, build_shingle_sets
from orbitgauge.llm.tasks import (
    SLICE_BYTES,
    apply_text_udf,
    checkpoint_to_storage,
    slice_text_batches,
    to_valid_text,
    exclude_ids,
)
from orbitgauge.operators.components import find_connected_components
from orbitgauge.operators.joins import LookupTable

_FINGERPRINT_COLUMNS = ["set_sum", "set_check"]
_SKETCH_SCHEMA = "doc_id long, n_shingles long, set_sum long, set_check long, regions array<long>, branches array<int>"
_LINKS_PER_TASK = 2**20


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    percent: int = 75,
    shingle_words: int = 5,
    forest: ForestConfig = ForestConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's minimum id) and ``kept`` for each document.

    Text is split into words on ASCII whitespace, with A-Z lower-cased. Two documents are linked if the
    Jaccard similarity of their shingle sets is greater than or equal to ``percent / 100``. Long texts
    are not truncated. Rows with no words (including null text) or a null id are never linked and are
    kept. Rows sharing an id are all returned, in the same group. Empty input produces no rows. Only the
    specified columns are read.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        to_valid_text(text_col).alias("text"),
    )
    sketches = checkpoint_to_storage(
        texts.mapInArrow(
            partial(_compute_sketches, forest, shingle_words), _SKETCH_SCHEMA
        )
    )
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")

    fingerprint_groups = valid_sketches.groupBy(*_FINGERPRINT_COLUMNS).agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("last")
    )
    exact_duplicates = (
        LookupTable(fingerprint_groups.filter("low < last"))
        .join(valid_sketches, _FINGERPRINT_COLUMNS, spread_by="doc_id")
        .filter("doc_id > low")
    )
    exact_duplicates = checkpoint_to_storage(
        exact_duplicates.select("doc_id", "low", *_FINGERPRINT_COLUMNS)
    )
    pairs, crowded_members = find_candidates(
        valid_sketches.join(
            exact_duplicates.hint("merge"),
            ["doc_id", *_FINGERPRINT_COLUMNS],
            "left_anti",
        ),
        forest,
    )

    candidate_ids = (
        pairs.selectExpr("explode(array(high, low)) AS doc_id")
        .union(crowded_members.select("doc_id"))
        .distinct()
    )
    texts = checkpoint_to_storage(
        LookupTable(candidate_ids).join(
            texts, ["doc_id"], "left_semi", spread_by="doc_id"
        )
    )
    verify_pairs = partial(_verify_candidate_pairs, texts, shingle_words, percent)
    roots = _find_group_roots(
        verify_pairs(pairs).union(exact_duplicates.select("doc_id", "low"))
    )

    unresolved_docs = checkpoint_to_storage(
        _filter_multi_group_regions(crowded_members, roots)
    )
    if not unresolved_docs.isEmpty():
        shingles = apply_text_udf(
            partial(_build_shingle_lists, shingle_words), "text", "array<long>"
        ).alias("shingles")
        shingle_sets = checkpoint_to_storage(
            texts.join(unresolved_docs.hint("merge"), "doc_id").select(
                "doc_id", "group", shingles
            )
        )
        unverified_pairs = find_candidate_pairs(shingle_sets, percent).join(
            pairs.hint("merge"), ["high", "low"], "left_anti"
        )
        roots = _find_group_roots(verify_pairs(unverified_pairs).union(roots))

    grouped_docs = _with_group_id(sketches.select("doc_id", "n_shingles"), roots)
    return grouped_docs.selectExpr(
        "doc_id", "n_shingles", "group AS component_id", "doc_id <=> group AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", **options
) -> DataFrame:
    """Deduplicate with ``find_near_duplicate_groups``, keeping each group's minimum id and all input columns."""
    duplicates = find_near_duplicate_groups(docs, id_col=id_col, **options).filter(
        "NOT kept"
    )
    return exclude_ids(docs, duplicates.select("doc_id"), id_col)


def _compute_sketches(
    forest: ForestConfig, shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the size, 128-bit fingerprint and LSH forest paths of each shingle set."""
    for batch in slice_text_batches(batches):
        offsets, shingles = build_shingle_sets(batch["text"], shingle_words)
        sizes = np.diff(offsets)
        checksums = (
            np.diff(lengths_to_offsets(values.view(np.int64))[offsets])
            for values in (shingles, mix64(shingles))
        )
        path_offsets = lengths_to_offsets((sizes > 0) * forest.trees)
        paths = (
            to_list_array(path_offsets, part.ravel())
            for part in forest.paths(np.unique(offsets), shingles)
        )
        column_names = [
            "doc_id",
            "n_shingles",
            *_FINGERPRINT_COLUMNS,
            "regions",
            "branches",
        ]
        yield pa.record_batch(
            [batch["doc_id"], sizes, *checksums, *paths], column_names
        )


def _build_shingle_lists(shingle_words: int, texts: pa.Array) -> pa.ListArray:
    offsets, shingles = build_shingle_sets(texts, shingle_words)
    return to_list_array(offsets, shingles.view(np.int64))


def _verify_candidate_pairs(
    texts: DataFrame, shingle_words: int, percent: int, pairs: DataFrame
) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold. Shuffles texts because shingle sets are twice as large."""

    def filter_similar_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in slice_text_batches(batches)
            for row_slice in slice_by_bytes(batch["other"], SLICE_BYTES)
        ):
            intersection_sizes, union_sizes = compute_overlap_sizes(
                chunk["text"], chunk["other"], shingle_words
            )
            yield chunk.select(["high", "low"]).filter(
                100 * intersection_sizes >= percent * union_sizes
            )

    pairs_with_low_text = pairs.join(texts.toDF("low", "other").hint("merge"), "low")
    return pairs_with_low_text.join(
        texts.toDF("high", "text").hint("merge"), "high"
    ).mapInArrow(filter_similar_pairs, "high long, low long")


def _find_group_roots(edges: DataFrame) -> DataFrame:
    """Map each document to its group's minimum id. Components are merged within each task first to save iterations."""
    edges = checkpoint_to_storage(edges)
    merged_edges = edges.coalesce(edges.count() // _LINKS_PER_TASK + 1).mapInArrow(
        _merge_locally, "high long, low long"
    )
    return find_connected_components(merged_edges)


def _merge_locally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, 16 * _LINKS_PER_TASK):
        ids, endpoints = np.unique(
            [column.to_numpy() for column in edges.columns], return_inverse=True
        )
        parents = np.arange(len(ids))
        while endpoints.size:
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parents != parents[parents]).any():
                parents = parents[parents]
            endpoints = parents[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        non_root_mask = ids != ids[parents]
        yield pa.record_batch(
            {"high": ids[non_root_mask], "low": ids[parents[non_root_mask]]}
        )


def _with_group_id(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("doc_id", "group").hint("merge"), "doc_id", "left")
    return joined.withColumn("group", F.coalesce("group", "doc_id"))


def _filter_multi_group_regions(
    crowded_members: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return ``doc_id`` and ``group`` for documents in crowded regions that contain more than one group."""
    members = checkpoint_to_storage(_with_group_id(crowded_members, roots))
    multi_group_regions = (
        members.groupBy("region")
        .agg((F.min("group") < F.max("group")).alias("mixed"))
        .filter("mixed")
    )
    return (
        LookupTable(multi_group_regions)
        .join(members, ["region"], "left_semi", spread_by="doc_id")
        .select("doc_id", "group")
        .distinct()
    )
