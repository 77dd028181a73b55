import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from orbitgauge.llm.arrays import slice_by_bytes, encode_varints, decode_varints
from orbitgauge.llm.tasks import bounded_sample, to_valid_text
from orbitgauge.llm.words import ALPHANUMERIC, NON_SPACE, Words
from tests.llm.corpus import plain_words, spaced_words

TEXTS = st.lists(st.text("aAzZ09 \t\n_@É 😀\0", max_size=30), max_size=6)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_splitting_matches_reference_regexes(texts):
    column = pa.array(["skipped", *texts])[1:]
    for char_class, split in ((NON_SPACE, spaced_words), (ALPHANUMERIC, plain_words)):
        words = Words.of(column, char_class)
        tokens = words.spellings().cast(pa.string()).to_pylist()
        assert [
            tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
        ] == list(map(split, texts))
        assert (
            len(set(zip(tokens, words.hashes())))
            == len(set(tokens))
            == len(set(words.hashes()))
        )


def test_hash_depends_on_every_byte_of_long_word():
    words = [
        "a" * i + "b" + "a" * (length - i)
        for length in (7, 8, 63, 64, 200)
        for i in range(length + 1)
    ]
    assert len(set(Words.of(pa.array(words), NON_SPACE).hashes())) == len(words)


@given(st.lists(st.integers(0, 2**62), min_size=1))
@settings(deadline=None, database=None)
def test_varints_round_trip(counts):
    encoded = encode_varints(
        np.array([0, len(counts) // 2, len(counts)]), np.array(counts)
    )
    assert decode_varints(encoded).tolist() == counts


def test_slices_cover_every_row_once():
    texts = pa.array(["", "x" * 25, "", "y", "z" * 9, ""])
    assert [
        row for rows in slice_by_bytes(texts, 10) for row in range(len(texts))[rows]
    ] == list(range(len(texts)))


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    # Synthetic text that deliberately contains an invalid UTF-8 byte.
    malformed = spark.sql("SELECT string(x'61ff62') AS text UNION ALL SELECT NULL")
    assert sorted(
        row[0] for row in malformed.select(to_valid_text("text")).collect()
    ) == ["", "a�b"]


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(9000, numPartitions=n), "id", 50, 9000).collect()
        for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50
