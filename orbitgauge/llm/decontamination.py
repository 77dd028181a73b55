"""Detect benchmark n-grams in a training corpus to prevent test set leakage."""

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitgauge.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
)
from orbitgauge.llm.tasks import (
    nest_source_row,
    apply_text_udf,
    broadcast_factory,
    checkpoint_to_storage,
    temp_column_name,
    to_valid_text,
    with_struct_fields,
)
from orbitgauge.llm.words import ALPHANUMERIC, Words
from orbitgauge.llm.wu_manber import WuManber

_HITS_SCHEMA = (
    "struct<n_words: bigint, hit_bits: array<bigint>, item_ids: array<string>>"
)


class _NgramIndex(NamedTuple):
    """Inverted index from distinct n-grams of one length to the benchmark items containing them."""

    matcher: WuManber
    item_offsets: np.ndarray
    items: np.ndarray


class BenchmarkIndex:
    """N-gram index of benchmark items. Each length is indexed separately so short items do not slow down the rest."""

    def __init__(self, items: pa.Table, window: int):
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        words = Words.of(items["text"].combine_chunks(), ALPHANUMERIC)
        encoded_words = words.spellings().dictionary_encode()
        self.item_ids = encoded_ids.dictionary
        self.vocabulary = encoded_words.dictionary

        token_ids = encoded_words.indices.to_numpy()
        word_counts = np.diff(words.offsets)
        lengths = np.minimum(word_counts, window)
        self.windows = []
        for length in np.unique(lengths[lengths > 0]):
            rows = np.flatnonzero(lengths == length)
            ngram_counts = word_counts[rows] - length + 1
            ngrams = token_ids[
                ranges(words.offsets[rows], ngram_counts)[:, None] + np.arange(length)
            ]
            patterns, pattern_ids = np.unique(ngrams, axis=0, return_inverse=True)
            item_indices = np.repeat(encoded_ids.indices.to_numpy()[rows], ngram_counts)
            self.windows.append(
                _NgramIndex(
                    WuManber(patterns),
                    *self._item_lists(pattern_ids, item_indices, len(patterns)),
                )
            )

    def search(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, bitset of matched words and matched item IDs for each text."""
        words = Words.of(texts, ALPHANUMERIC)
        token_ids = (
            pc.index_in(words.spellings(), self.vocabulary).fill_null(-1).to_numpy()
        )
        text_indices = offsets_to_segment_ids(words.offsets)
        hit_mask = np.zeros(len(token_ids), np.bool_)
        matched_rows = [text_indices[:0]]
        matched_items = [text_indices[:0]]
        for matcher, item_offsets, item_indices in self.windows:
            starts, pattern_ids = matcher.search(token_ids)
            in_same_text = (
                text_indices[starts] == text_indices[starts + matcher.length - 1]
            )
            hit_mask[starts[in_same_text, None] + np.arange(matcher.length)] = True
            match_keys = np.unique(
                text_indices[starts[in_same_text]] * len(item_offsets)
                + pattern_ids[in_same_text]
            )
            rows, pattern_ids = np.divmod(match_keys, len(item_offsets))
            item_counts = item_offsets[pattern_ids + 1] - item_offsets[pattern_ids]
            matched_rows.append(np.repeat(rows, item_counts))
            matched_items.append(
                item_indices[ranges(item_offsets[pattern_ids], item_counts)]
            )

        offsets, matched_items = self._item_lists(
            np.concatenate(matched_rows), np.concatenate(matched_items), len(texts)
        )
        fields = {
            "n_words": pa.array(np.diff(words.offsets)),
            "hit_bits": _build_hit_bitsets(hit_mask, text_indices, words.offsets),
            "item_ids": to_list_array(offsets, self.item_ids.take(matched_items)),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def _item_lists(
        self, group_ids: np.ndarray, items: np.ndarray, num_groups: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct items in each of ``num_groups`` groups, as offsets and values."""
        group_ids, items = np.divmod(
            np.unique(group_ids * len(self.item_ids) + items), len(self.item_ids)
        )
        return lengths_to_offsets(np.bincount(group_ids, minlength=num_groups)), items


def _build_hit_bitsets(
    hit_mask: np.ndarray, text_indices: np.ndarray, word_offsets: np.ndarray
) -> pa.ListArray:
    """Build a bitset per text, with bit i set if word i matched. Texts without hits get an empty list."""
    positions = np.flatnonzero(hit_mask)
    rows = text_indices[positions]
    bitset_lengths = np.zeros(len(word_offsets) - 1, np.int64)
    bitset_lengths[rows] = (np.diff(word_offsets)[rows] + 63) // 64
    offsets = lengths_to_offsets(bitset_lengths)
    bits = np.zeros(64 * offsets[-1], np.bool_)
    bits[64 * offsets[rows] + positions - word_offsets[rows]] = True
    return to_list_array(offsets, np.packbits(bits, bitorder="little").view("<i8"))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    one_hit_in: int = 20,
    part_bytes: int = 4 * 2**20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` to each document.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A word is a hit
    if it belongs to an n-gram of ``window`` words that also occurs in a benchmark item; a shorter
    item is treated as a single n-gram. ``item_ids`` lists the matched items as sorted strings. A
    document is contaminated if at least one word in ``one_hit_in`` is a hit.

    Null or empty texts have no words and are not contaminated. Long texts are not truncated. All
    rows are preserved, and existing columns with the output names are overwritten. Items without
    words match nothing, duplicate items count once, rows sharing an ``item_id`` form one item, and
    a null ID is reported as "".

    Args:
        benchmark: DataFrame with ``item_id`` and ``text`` columns.
        part_bytes: Maximum bytes of benchmark text per broadcast index, unless a single item is larger.
            A benchmark within the limit needs one pass and no shuffle. A larger one is searched by
            partition, and hits from the additional partitions are joined to the documents on ``id_col``.
    """
    first_search, *extra_searches = (
        partial(_find_hits, part, window, text_col)
        for part in _partition_benchmark(benchmark, part_bytes)
    )
    hits_col = temp_column_name()
    hits_df = with_struct_fields(docs, F.struct(first_search().alias(hits_col)))
    hits = F.col(hits_col)
    hit_bits = hits["hit_bits"]
    item_ids = hits["item_ids"]
    if extra_searches:
        key_col = temp_column_name()
        extra_hits_col = temp_column_name()
        join_key = F.struct(
            F.col(id_col).alias("id"), F.xxhash64(to_valid_text(text_col)).alias("text")
        )
        extra_hit_dfs = (
            checkpoint_to_storage(
                docs.select(
                    join_key.alias(key_col), F.inline(F.array(search()))
                ).filter("size(item_ids) > 0")
            )
            for search in extra_searches
        )
        merged_df = (
            reduce(DataFrame.union, extra_hit_dfs)
            .groupBy(key_col)
            .agg(F.collect_set(F.struct("hit_bits", "item_ids")))
        )
        hits_df = hits_df.withColumn(key_col, join_key).join(
            checkpoint_to_storage(merged_df.toDF(key_col, extra_hits_col)).hint(
                "merge"
            ),
            key_col,
            "left",
        )
        extra_hits = F.coalesce(extra_hits_col, F.array())
        hit_bits = F.aggregate(extra_hits["hit_bits"], hit_bits, _union_bitsets)
        item_ids = F.array_union(item_ids, F.flatten(extra_hits["item_ids"]))

    n_hit = F.aggregate(
        hit_bits, F.lit(0).cast("long"), lambda total, bits: total + F.bit_count(bits)
    )
    counts_df = hits_df.withColumns(
        {"n_words": hits["n_words"], "n_hit": n_hit, "item_ids": F.sort_array(item_ids)}
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        one_hit_in * F.col("n_hit") >= F.col("n_words")
    )
    return counts_df.withColumn("contaminated", is_contaminated).drop(
        *set(hits_df.columns) - set(docs.columns)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    **options,
) -> DataFrame:
    """Filter out documents flagged by ``find_contamination``, leaving all columns unchanged."""
    flagged_df = find_contamination(
        nest_source_row(docs, id_col, text_col), benchmark, **options
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def _union_bitsets(left: Column, right: Column) -> Column:
    return F.zip_with(
        left, right, lambda x, y: F.zeroifnull(x).bitwiseOR(F.zeroifnull(y))
    )


def _find_hits(part: DataFrame, window: int, text_col: str) -> Column:
    get_index = broadcast_factory(
        part.sparkSession, partial(BenchmarkIndex, part.toArrow(), window)
    )
    return apply_text_udf(
        lambda texts: get_index().search(texts), text_col, _HITS_SCHEMA
    )


def _partition_benchmark(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct items, adding partitions until each fits in ``part_bytes`` or holds one item."""
    items_df = checkpoint_to_storage(
        benchmark.select(
            *(to_valid_text(name).alias(name) for name in ("item_id", "text"))
        ).distinct()
    )
    item_bytes = F.octet_length("item_id") + F.octet_length("text")
    num_partitions = 1
    while True:
        partition_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_partitions))
        sizes_df = items_df.groupBy(partition_id).agg(
            F.sum(item_bytes).alias("bytes"), F.count("*").alias("items")
        )
        largest_bytes = sizes_df.filter("items > 1").agg(F.max("bytes")).first()[0] or 0
        if largest_bytes <= part_bytes:
            return [
                items_df.filter(partition_id == row[0]) for row in sizes_df.collect()
            ] or [items_df]
        num_partitions = num_partitions * largest_bytes // part_bytes + 1
