"""Encode text as token ids using a Hugging Face ``tokenizers`` JSON file."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from orbitgauge.llm.arrays import from_binary_array, lengths_to_offsets
from orbitgauge.llm.word_cache import WordCache

_WORDS_PER_CALL = 256


class TextEncoder:
    """Encoder that produces the same ids as ``tokenizers``, without adding special tokens.

    Byte-level BPE never merges whitespace with a preceding non-whitespace character. For these tokenizers,
    texts are split at those boundaries and each distinct word is encoded once. Others encode the full text.
    """

    def __init__(self, tokenizer_json: bytes):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(vocabulary_size(tokenizer_json), np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._cache = (
            WordCache(self._encode_words)
            if _is_word_splittable(json.loads(tokenizer_json))
            else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._cache is None:
            return pa.array(self._ids(texts.to_pylist()), pa.list_(pa.int32()))
        offsets, data = from_binary_array(texts)
        return self._cache.encode(offsets, data, _word_starts(data))

    def _ids(self, texts: list, **options) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False, **options
            )
        ]

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batches, then recover per-word offsets from the byte length of each token."""
        batches = (
            words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(words), _WORDS_PER_CALL)
        )
        encoded = (
            self._ids([[word.decode() for word in batch]], is_pretokenized=True)[0]
            for batch in batches
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        return (
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]),
                lengths_to_offsets([len(word) for word in words]),
            ),
            ids,
        )


def vocabulary_size(tokenizer_json: bytes) -> int:
    return max(Tokenizer.from_buffer(tokenizer_json).get_vocab().values()) + 1


def _is_word_splittable(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }.items() <= pre_tokenizer.items()
    unsupported_token_flags = (
        token["lstrip"]
        or token["rstrip"]
        or not all("!" <= character <= "~" for character in token["content"])
        for token in config["added_tokens"]
    )
    model = config["model"]
    has_unsupported_options = any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    return (
        is_plain_byte_level
        and model["type"] == "BPE"
        and not (
            has_unsupported_options
            or config["normalizer"]
            or any(unsupported_token_flags)
        )
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that follow a character guaranteed not to be whitespace."""
    is_word_start = (data == 0x20) | (data == 0x0A)
    is_word_start[1:] &= data[:-1] > 0x20
    # In UTF-8, non-ASCII whitespace is two bytes with lead byte 0xC2, or three with lead byte 0xE1 to 0xE3.
    is_word_start[2:] &= data[:-2] != 0xC2
    is_word_start[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return is_word_start
