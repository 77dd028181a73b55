import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orbitgauge.llm.lsh_forest import ForestConfig, find_candidates
from orbitgauge.llm.near_duplicates import find_near_duplicate_groups
from orbitgauge.llm.prefix_filter import find_candidate_pairs
from orbitgauge.llm.queries import near_duplicates
from orbitgauge.llm.shingles import build_shingle_sets
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_prose, spaced_words
from tests.support import read_rows, values


def is_near_duplicate(left: set, right: set) -> bool:
    return 100 * len(left & right) >= 75 * len(left | right)


def reference_shingles(words: list[str]) -> set:
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_groups(texts: list) -> list[tuple]:
    shingle_sets = [reference_shingles(spaced_words(text)) for text in texts]
    inverted_index, groups = defaultdict(set), list(range(len(texts)))
    for doc_id, shingles in enumerate(shingle_sets):
        for candidate_id in set().union(
            *(inverted_index[shingle] for shingle in shingles)
        ):
            if groups[candidate_id] != groups[doc_id] and is_near_duplicate(
                shingle_sets[candidate_id], shingles
            ):
                low, high = sorted([groups[candidate_id], groups[doc_id]])
                groups = [low if group == high else group for group in groups]
        for shingle in shingles:
            inverted_index[shingle].add(doc_id)
    return [
        (doc_id, len(shingle_sets[doc_id]), group, group == doc_id)
        for doc_id, group in enumerate(groups)
    ]


def adversarial_texts() -> list:
    """Generate near-threshold variants, templated pages, a long transitive chain and pairs at the threshold."""
    rng = random.Random(0)
    unique_words = (f"u{i}" for i in range(10**6))
    base, template, chain, boundary = (
        [next(unique_words) for _ in range(size)] for size in (100, 80, 500, 44)
    )
    variants = [
        [f"typo{rng.randrange(2)}" if rng.random() < 0.025 else word for word in base]
        for _ in range(150)
    ]
    pages = [
        template + [next(unique_words) for _ in range(rng.randrange(11, 40))]
        for _ in range(100)
    ]
    windows = [chain[i : i + 80] for i in range(0, 400, 8)]
    unrelated = [random_prose(seed, rng.randrange(1, 60)) for seed in range(60)]
    texts = [
        " ".join(words)
        for words in [
            *variants,
            *pages,
            *windows,
            *unrelated,
            boundary,
            boundary[:34],
            boundary[11:],
        ]
    ]
    rng.shuffle(texts)
    return [
        *texts,
        *EDGE_CASE_TEXTS,
        "ONE\n",
        "long text " * 9,
        *[texts[0].upper()] * 30,
    ]


@pytest.mark.parametrize("joins", ["broadcast", "salted"])
def test_groups_match_brute_force(spark, request, joins):
    forest = ForestConfig()
    if joins == "salted":
        request.getfixturevalue("no_broadcast")
        request.getfixturevalue("tiny_slices")
        forest = ForestConfig(trees=12, region_depth=1, leaf_size=2)
    texts = adversarial_texts()
    assert values(
        find_near_duplicate_groups(documents(spark, texts), forest=forest)
    ) == brute_force_groups(texts)


def test_minhash_collision_rate_matches_jaccard_similarity():
    words = [f"u{i}" for i in range(404)]
    shingle_sets = build_shingle_sets(
        pa.array([" ".join(words), " ".join(words[:304])]), 5
    )
    for depth in (1, 4):
        regions, _ = ForestConfig(trees=2000, region_depth=depth).paths(*shingle_sets)
        assert np.mean(regions[0] == regions[1]) == pytest.approx(0.75**depth, abs=0.04)


def test_tree_depth_adapts_to_region_density(spark):
    sparse = [(doc_id, [5], [doc_id << 24]) for doc_id in range(3)]
    dense = [(10 + n, [6], [n // 3 << 24 | n]) for n in range(6)]
    isolated = [(20, [1], [0]), (21, [9], [0])]
    sketches = spark.createDataFrame(
        sparse + dense + isolated,
        "doc_id long, regions array<long>, branches array<int>",
    )
    pairs, members = find_candidates(sketches, ForestConfig(leaf_size=3))
    leaf_pairs = [
        pair
        for start in (0, 10, 13)
        for pair in combinations(range(start, start + 3), 2)
    ]
    assert values(pairs, "low", "high") == sorted([*leaf_pairs, (12, 13)])
    assert Counter(region for _, region in values(members)) == {6: 6, 1: 1, 9: 1}


def test_prefix_filter_has_no_false_negatives_and_skips_same_group_pairs(spark):
    rng = random.Random(0)
    sets = [set(rng.sample(range(16), rng.randrange(1, 14))) for _ in range(300)]
    groups = [min(doc_id % 10, 4) for doc_id in range(len(sets))]
    rows = [
        (doc_id, groups[doc_id], list(shingles)) for doc_id, shingles in enumerate(sets)
    ]
    df = spark.createDataFrame(rows, "doc_id long, group long, shingles array<long>")
    candidates = set(values(find_candidate_pairs(df, 75)))
    cross_group = {
        (high, low)
        for low, high in combinations(range(len(sets)), 2)
        if groups[low] != groups[high]
    }
    assert (
        {
            pair
            for pair in cross_group
            if is_near_duplicate(sets[pair[0]], sets[pair[1]])
        }
        <= candidates
        <= cross_group
    )
    assert len(candidates) < len(cross_group) / 4


def test_handles_null_and_duplicate_doc_ids(spark):
    docs = documents(
        spark, ["a b", "a b", "a b", "c", "c", "a b"], ids=[None, 5, 5, 5, 3, 9]
    )
    assert values(
        find_near_duplicate_groups(docs), "doc_id", "component_id", "kept"
    ) == [(None, None, True), (3, 3, True), *[(5, 3, False)] * 3, (9, 3, False)]


def test_job_matches_brute_force(spark, data_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert values(near_duplicates(spark, data_dir)) == brute_force_groups(texts)
