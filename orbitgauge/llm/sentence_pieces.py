"""Encode and decode text with a SentencePiece vocabulary.

The uncached words in a batch are concatenated into one string, which ``piece_lattice`` indexes with
a suffix array and segments into pieces. Token ids match those of the ``sentencepiece`` library,
which is used here only to load the model file and normalise text.
"""

import os
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orbitgauge.llm.arrays import (
    from_binary_array,
    to_list_array,
    from_list_array,
    lengths_to_offsets,
)
from orbitgauge.llm.piece_lattice import UNKNOWN, Lattice
from orbitgauge.llm.tasks import (
    apply_text_udf,
    broadcast_factory,
    slice_text_batches,
    to_valid_text,
    with_struct_fields,
)
from orbitgauge.llm.word_cache import WordCache, read_tokenizer

SPACE_MARK = "▁"

_CACHE_BYTES = 32 * 2**20


class PieceCodec:
    """Encoder and decoder for a SentencePiece model with whitespace splitting and byte fallback."""

    def __init__(self, model: bytes, algorithm: str = "bpe"):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        pieces = processor.id_to_piece(list(range(len(processor))))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = [
            i
            for i in range(len(pieces))
            if not any(check(i) for check in special_checks)
        ]
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if processor.unk_id() in self._byte_ids or any(
            SPACE_MARK in pieces[i].lstrip(SPACE_MARK) for i in normal_ids
        ):
            raise ValueError(
                "The model must fall back to bytes, and no piece may span two words."
            )

        self._lattice = Lattice(
            {pieces[i]: processor.get_score(i) for i in normal_ids}, algorithm
        )
        self._ids = np.array(processor.piece_to_id(self._lattice.pieces))
        self._cache = WordCache(self._encode_words, _CACHE_BYTES)

        surfaces = [
            processor.decode([piece_id]).encode() for piece_id in range(len(pieces))
        ]
        for piece_id in normal_ids:
            surfaces[piece_id] = pieces[piece_id].replace(SPACE_MARK, " ").encode()
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.binary())
        self._added_prefix = (
            " " if processor.normalize("a").startswith(SPACE_MARK) else ""
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalised = [
            self._model.normalize(text) if text else b""
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        offsets, data = from_binary_array(pa.array(normalised, pa.large_binary()))
        marker = SPACE_MARK.encode()
        is_word_start = np.zeros(len(data), np.bool_)
        is_word_start[:-2] = (
            (data[:-2] == marker[0])
            & (data[1:-1] == marker[1])
            & (data[2:] == marker[2])
        )
        # Only the first of several consecutive space markers starts a word.
        is_word_start[3:] &= ~is_word_start[:-3]
        return self._cache.encode(offsets, data, is_word_start)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        offsets, ids = from_list_array(id_lists)
        in_vocab = (ids >= 0) & (ids < len(self._surfaces))
        surfaces = self._surfaces.take(
            np.where(in_vocab, ids, self._model.unk_id()).astype(np.int64)
        )
        joined = pc.binary_join(to_list_array(offsets, surfaces), b"").to_pylist()
        texts = [
            text.decode(errors="replace").removeprefix(self._added_prefix)
            for text in joined
        ]
        return pa.array(texts, pa.string())

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # Normalised text has no literal spaces, so no piece can span the space used here as a word terminator.
        text = b" ".join([*words, b""]).decode()
        path = self._lattice.best_path(text)
        unknown_indices = np.flatnonzero(path == UNKNOWN)
        unknown_chars = [
            text[i]
            for i in lengths_to_offsets(self._lattice.lengths[path])[
                unknown_indices
            ].tolist()
        ]
        fallback_bytes = [char.strip(" ").encode() for char in unknown_chars]

        counts = np.ones(len(path), np.int64)
        counts[unknown_indices] = [len(char_bytes) for char_bytes in fallback_bytes]
        ids = np.repeat(self._ids[path], counts)
        ids[np.repeat(path == UNKNOWN, counts)] = self._byte_ids[
            np.frombuffer(b"".join(fallback_bytes), np.uint8)
        ]
        return np.append(0, np.cumsum(counts)[counts == 0]), ids


def encode_pieces(
    docs: DataFrame,
    model: str | os.PathLike,
    *,
    algorithm: str = "bpe",
    text_col: str = "text",
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each text, in a single pass with no shuffle.

    Null or empty text yields an empty list, and long text is not truncated. Out-of-vocabulary
    characters fall back to their UTF-8 bytes. All rows are kept, including duplicates, and an
    existing ``ids`` column is replaced.

    Args:
        model: Path to a SentencePiece model file with byte fallback and no user-defined symbols.
        algorithm: The algorithm the model was trained with, "bpe" or "unigram".
    """
    get_codec = broadcast_factory(
        docs.sparkSession, partial(PieceCodec, read_tokenizer(model), algorithm)
    )
    ids = apply_text_udf(
        lambda texts: get_codec().encode(texts), text_col, "array<int>"
    )
    return with_struct_fields(docs, F.struct(ids.alias("ids")))


def decode_pieces(
    df: DataFrame, model: str | os.PathLike, *, ids_col: str = "ids"
) -> DataFrame:
    """Decode each list of token ids into a ``decoded`` column, replacing any existing one.

    The result is the original text after model normalisation; U+2581, the model's space marker,
    decodes to a space. A null or empty list yields "". Control ids are skipped, null or
    out-of-vocabulary ids decode to the model's unknown token, and invalid UTF-8 decodes to U+FFFD.
    """
    get_codec = broadcast_factory(
        df.sparkSession, partial(PieceCodec, read_tokenizer(model))
    )

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                get_codec().decode(id_lists[i : i + 256])
                for i in range(0, len(id_lists), 256)
            ]
        )

    return with_struct_fields(df, F.struct(decode_udf(ids_col).alias("decoded")))


def encode_and_verify_pieces(
    docs: DataFrame,
    model: str | os.PathLike,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode each text and check that its token ids decode back to the input.

    Returns ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``, the result of the check. Combines
    ``encode_pieces`` and ``decode_pieces`` using one Python worker per task instead of two.
    """
    get_codec = broadcast_factory(
        docs.sparkSession, partial(PieceCodec, read_tokenizer(model))
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            ids = get_codec().encode(batch["text"])
            n_tokens = ids.value_lengths().cast("int64")
            matches = pc.equal(get_codec().decode(ids), batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "n_tokens": n_tokens,
                    "round_trip": matches,
                }
            )

    texts_df = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        to_valid_text(text_col).alias("text"),
    )
    return texts_df.mapInArrow(
        encode_batches, "doc_id long, ids array<int>, n_tokens long, round_trip boolean"
    )
