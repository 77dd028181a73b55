import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orbitgauge.llm.arrays import from_binary_array, lengths_to_offsets
from orbitgauge.llm.bit_packing import (
    PackedReader,
    PackedWriter,
    id_bit_width,
    pack,
    unpack,
)
from orbitgauge.llm.byte_bpe import TextEncoder
from orbitgauge.llm.queries import BYTE_TOKENIZER, packed_tokens
from orbitgauge.llm.token_files import TokenFiles, write_token_files
from orbitgauge.llm.word_cache import WordCache, read_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import read_rows, values

FRAGMENTS = [
    *" \n\t\r\x1c\x7f\x85\xa0   　aé1.😀語",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_buffer(read_tokenizer(BYTE_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(read_tokenizer(BYTE_TOKENIZER))


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, database=None, max_examples=500)
def test_per_word_encoding_matches_reference_tokenizer(encoder, library, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == list(map(library, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_json = read_tokenizer("word_bpe_49k.json")
    text = "Some  Words,\nas they come"
    expected = (
        Tokenizer.from_buffer(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert TextEncoder(tokenizer_json).encode(pa.array([text])).to_pylist() == [
        expected
    ]


@pytest.mark.parametrize(("budget", "encodings"), [(10_000, 2), (0, 6)])
def test_cache_reencodes_words_only_after_eviction(budget, encodings):
    encoded_words = []

    def encode_as_bytes(words):
        encoded_words.extend(words)
        return from_binary_array(pa.array(words))

    cache = WordCache(encode_as_bytes, budget)
    offsets, data = from_binary_array(pa.array([" a b", "", " b"]))
    for _ in range(3):
        assert cache.encode(offsets, data, data == 32).to_pylist() == [
            list(b" a b"),
            [],
            list(b" b"),
        ]
    assert len(encoded_words) == encodings


def test_id_bit_width_is_minimal():
    assert [
        id_bit_width(size) for size in (1, 2, 3, 32_000, 50_257, 65_536, 65_537)
    ] == [1, 1, 2, 15, 16, 16, 17]


@pytest.mark.parametrize("width", range(1, 33))
def test_bit_packing_is_contiguous_and_little_endian(width):
    for count in (0, 1, 8, 29):
        ids = np.random.default_rng(width).integers(2**width, size=count)
        packed_int = sum(int(value) << width * i for i, value in enumerate(ids))
        assert pack(ids, width) == packed_int.to_bytes(
            (count * width + 7) // 8, "little"
        )
        assert unpack(pack(ids, width), width, count).tolist() == ids.tolist()
    with pytest.raises(ValueError):
        pack(np.array([2**width]), width)


def test_reader_supports_range_reads_and_rejects_truncated_files():
    ids = np.random.default_rng(0).integers(2**13, size=50)
    sink = pa.BufferOutputStream()
    writer = PackedWriter(sink, 13, block_ids=16)
    writer.append(np.array([3, 5]), lengths_to_offsets([7, 13]), ids[:20])
    writer.append(np.array([8]), lengths_to_offsets([30]), ids[20:])
    writer.finish()
    buffer = sink.getvalue()
    reader = PackedReader(pa.BufferReader(buffer))
    assert all(
        list(reader.read(start, end)) == list(ids[start:end])
        for end in range(51)
        for start in range(end + 1)
    )
    assert list(reader.document(5)) == list(ids[7:20])
    with pytest.raises(KeyError):
        reader.document(4)
    with pytest.raises(ValueError):
        PackedReader(pa.BufferReader(buffer[:-3]))


def test_edge_case_rows_round_trip_in_order_ignoring_orphan_files(
    spark, library, tmp_path
):
    rows = [*zip([7, -3, 5, 2, 2, 2, 0, 1], EDGE_CASE_TEXTS), (None, "left out")]
    docs = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    write_token_files(docs, tmp_path, BYTE_TOKENIZER, end_id=2, file_tokens=100)
    (tmp_path / "tokens-000000-0000-lost.bin").write_bytes(b"what a lost executor left")

    sorted_rows = sorted((doc_id, text or "") for doc_id, text in rows[:-1])
    ids = [[*library(text), 2] for _, text in sorted_rows]
    token_files = TokenFiles(spark, tmp_path)
    offsets = accumulate(map(len, ids), initial=0)
    assert values(token_files.documents()) == list(
        zip((doc_id for doc_id, _ in sorted_rows), offsets, ids)
    )
    assert list(token_files.document(5)) == [*library(EDGE_CASE_TEXTS[2]), 2]
    with pytest.raises(FileExistsError):
        write_token_files(docs, tmp_path, BYTE_TOKENIZER, end_id=2)


def test_job_matches_reference_tokenizer(spark, data_dir, library):
    expected, offset = [], 0
    for document in sorted(
        read_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*library(document["text"]), 2], "<u4")
        expected.append((document["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert values(packed_tokens(spark, data_dir)) == expected
