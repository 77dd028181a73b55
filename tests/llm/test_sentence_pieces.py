import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from orbitgauge.llm.piece_lattice import Lattice
from orbitgauge.llm.queries import PIECE_MODEL, sentence_piece_ids
from orbitgauge.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from orbitgauge.llm.word_cache import read_tokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import read_rows, values

FRAGMENTS = [
    *" \n\t\r\0aeéns1.=-😀語ﬁＡ▁\U0010ffff",
    "  ",
    " " * 15,
    "the",
    "ation",
    "inter",
    "<s>",
    "<0x41>",
    "****",
]
SCORES = {"a": -2.0, "b": -2.5, "ab": -4.0, "ba": -3.0, "aba": -7.0, "bbb": -1.0}


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_tokenizer(PIECE_MODEL))


@pytest.fixture(scope="module")
def codec():
    return PieceCodec(read_tokenizer(PIECE_MODEL))


def best_score(text: str) -> float:
    candidates = (
        score + best_score(text[len(piece) :])
        for piece, score in SCORES.items()
        if text.startswith(piece)
    )
    return max(candidates, default=0.0)


def reference_merge(text: str, scores: dict[str, int]) -> list[str]:
    pieces = list(text)
    while candidates := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(zip(pieces, pieces[1:]))
        if a + b in scores
    ]:
        _, i = min(candidates)
        pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
    return pieces


def random_words(alphabet: str, count: int, max_length: int) -> list[str]:
    rng = np.random.default_rng(0)
    return [
        "".join(rng.choice(list(alphabet), rng.integers(1, max_length + 1)))
        for _ in range(count)
    ]


def pieces_by_word(lattice: Lattice, words: list[str]) -> list[list[str]]:
    path = " ".join(
        lattice.pieces[piece_id] or "|"
        for piece_id in lattice.best_path("|".join(words))
    )
    return [word.split() for word in path.split("|")]


@given(st.text("ab?", max_size=30))
@settings(deadline=None, database=None)
def test_edges_list_all_piece_matches_in_position_order(text):
    lattice = Lattice(SCORES, "unigram")
    edges = [
        (i, lattice.pieces[piece_id] or "?")
        for chunk in lattice.edges(text)
        for i, piece_id in zip(*chunk)
    ]
    pieces = ["?", *sorted(SCORES)]
    assert edges == [
        (i, piece)
        for i in range(len(text))
        for piece in pieces
        if text.startswith(piece, i)
    ]


@given(st.text("ab", max_size=12))
@settings(deadline=None, database=None)
def test_unigram_selects_highest_scoring_segmentation(text):
    lattice = Lattice(SCORES, "unigram")
    pieces = [lattice.pieces[piece_id] for piece_id in lattice.best_path(text)]
    assert "".join(pieces) == text and sum(
        SCORES[piece] for piece in pieces
    ) == best_score(text)


def test_batched_segmentation_is_optimal_for_each_word():
    words = random_words("ab", 400, 10)
    segmentations = pieces_by_word(Lattice(SCORES, "unigram"), words)
    assert ["".join(pieces) for pieces in segmentations] == words
    assert [sum(map(SCORES.get, pieces)) for pieces in segmentations] == [
        best_score(word) for word in words
    ]


@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(-4, 0), max_size=25
    )
)
@settings(deadline=None, database=None)
def test_bpe_matches_reference_with_ties_and_unreachable_pieces(merge_scores):
    scores = {"a": 0, "b": 0, **merge_scores}
    words = random_words("ab", 200, 16)
    assert pieces_by_word(Lattice(scores, "bpe"), words) == [
        reference_merge(word, scores) for word in words
    ]


def test_encoding_matches_sentencepiece_for_words_longer_than_a_chunk(codec, library):
    texts = [
        "a" * 140_001,
        "=" * 999,
        "".join(random_words("etaoinq", 30_000, 9)),
        "inter" * 30_000,
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=8,
        max_size=8,
    )
)
@settings(deadline=None, database=None)
def test_bpe_matches_sentencepiece_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_encoding_matches_sentencepiece_for_vocabulary_pieces_and_pairs(codec, library):
    pieces = [
        piece.replace("▁", " ")
        for piece in library.id_to_piece(list(range(len(library))))
    ]
    texts = [
        *pieces,
        *(f"\n{left}{right}" for left, right in zip(pieces, pieces[7::3])),
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_edge_case_rows_round_trip(spark, library):
    encoded = encode_pieces(
        documents(spark, EDGE_CASE_TEXTS, partitions=1), PIECE_MODEL
    )
    expected = [
        (doc_id, library.encode(text or ""), text or "")
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert (
        values(
            decode_pieces(encoded, PIECE_MODEL).coalesce(1), "doc_id", "ids", "decoded"
        )
        == expected
    )


def test_decode_handles_null_control_and_invalid_ids(spark, library):
    word_ids = library.encode("word")
    invalid_utf8_id = library.piece_to_id("<0xFF>")
    inputs = [
        None,
        [],
        [1, *word_ids, 2],
        [*word_ids, None, -1, 10**6],
        [invalid_utf8_id],
    ]
    decoded = decode_pieces(
        spark.createDataFrame(enumerate(inputs), "row int, ids array<int>").coalesce(1),
        PIECE_MODEL,
    )
    assert [text for _, text in values(decoded, "row", "decoded")] == [
        "",
        "",
        "word",
        "word" + " ⁇ " * 3,
        "�",
    ]


def test_job_matches_sentencepiece(spark, data_dir, library):
    expected = [
        (row["doc_id"], library.encode(row["text"]), True)
        for row in read_rows(data_dir, "documents")
    ]
    assert sorted(
        map(tuple, sentence_piece_ids(spark, data_dir).drop("n_tokens").collect())
    ) == sorted(expected)
