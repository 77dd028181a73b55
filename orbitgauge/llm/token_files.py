"""Write a corpus as bit-packed token files for a training data loader, and read them back.

The output folder contains files in the ``bit_packing`` format and a Parquet ``manifest`` table that
lists them. Each task attempt writes to unique file names, and Spark commits the manifest rows of only
one attempt. Files from failed or duplicate attempts are therefore never listed, and a folder without
a manifest is incomplete.
"""

import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orbitgauge.llm.arrays import to_list_array, from_list_array
from orbitgauge.llm.bit_packing import PackedReader, PackedWriter, id_bit_width
from orbitgauge.llm.byte_bpe import TextEncoder, vocabulary_size
from orbitgauge.llm.tasks import (
    SLICE_BYTES,
    broadcast_factory,
    slice_text_batches,
    to_valid_text,
)
from orbitgauge.llm.word_cache import read_tokenizer
from orbitgauge.sources.files import Folder

_MANIFEST_SCHEMA = "file string, part int, sequence int, first_doc_id long, last_doc_id long, documents long, tokens long"


def write_token_files(
    docs: DataFrame,
    folder: str | os.PathLike,
    tokenizer: str | os.PathLike,
    *,
    end_id: int,
    file_tokens: int = 2**27,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> "TokenFiles":
    """Encode each text, append ``end_id``, and write the token ids in ascending ``id_col`` order.

    Null or empty text is written as just ``end_id``. Documents are never split across files,
    regardless of length. Rows with duplicate ids are all written, ordered by text. Rows with a null
    id cannot be ordered and are dropped. Empty input yields an empty manifest. Other columns are not read.

    Args:
        folder: Output folder. Must be empty or not exist, and be accessible to PyArrow on every executor.
        tokenizer: Path to a tokenizer file from the ``tokenizers`` library.
        file_tokens: Token count at which a task rolls over to a new file.
    """
    spark, folder = docs.sparkSession, str(folder).rstrip("/")
    if Folder(spark, folder).names():
        raise FileExistsError(f"{folder} is not empty.")
    definition = read_tokenizer(tokenizer)
    bit_width = id_bit_width(max(vocabulary_size(definition), end_id + 1))
    encode = partial(
        _encode_batches,
        broadcast_factory(spark, partial(TextEncoder, definition)),
        end_id,
    )
    sorted_df = (
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            to_valid_text(text_col).alias("text"),
        )
        .filter("doc_id IS NOT NULL")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    manifest_df = sorted_df.mapInArrow(
        lambda batches: _write_files(encode(batches), folder, bit_width, file_tokens),
        _MANIFEST_SCHEMA,
    )
    manifest_df.write.parquet(f"{folder}/manifest")
    return TokenFiles(spark, folder)


class TokenFiles:
    """Reader for a completed ``write_token_files`` output folder."""

    def __init__(self, spark: SparkSession, folder: str | os.PathLike):
        self.folder = str(folder).rstrip("/")
        self._listed = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def manifest(self) -> DataFrame:
        """Return one row per file, with the file's global token offset in ``start``."""
        running_total = F.sum("tokens").over(Window.orderBy("part", "sequence"))
        return self._listed.withColumn("start", running_total - F.col("tokens"))

    def documents(self) -> DataFrame:
        """Read each document's ``doc_id``, ``start`` (global token offset) and ``ids`` from the files."""
        files_df = (
            self.manifest()
            .select("file", "start")
            .repartition(max(self._listed.count(), 1))
        )
        return files_df.mapInArrow(
            partial(_read_files, self.folder), "doc_id long, start long, ids array<int>"
        )

    def document(self, doc_id: int) -> np.ndarray:
        """Return one document's token ids, reading only the index and relevant blocks of a single file."""
        matching_df = self._listed.filter(
            F.lit(doc_id).between(F.col("first_doc_id"), F.col("last_doc_id"))
        )
        entry = matching_df.orderBy("part", "sequence").first()
        if entry is None:
            raise KeyError(doc_id)
        filesystem, path = _resolve_filesystem(self.folder)
        with filesystem.open_input_file(f"{path}/{entry.file}") as source:
            return PackedReader(source).document(doc_id)


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path or URI to a PyArrow filesystem and path."""
    if not re.match(r"\w+:/", folder):
        return fs.LocalFileSystem(), os.path.abspath(folder)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _encode_batches(
    encoder: Callable[[], TextEncoder], end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    for batch in slice_text_batches(batches, 4 * SLICE_BYTES):
        offsets, ids = from_list_array(encoder().encode(batch["text"]))
        yield batch["doc_id"].to_numpy(), offsets + np.arange(len(offsets)), np.insert(
            ids, offsets[1:], end_id
        )


def _write_files(
    batches: Iterator[tuple], folder: str, bit_width: int, file_tokens: int
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex
    for sequence, first_batch in enumerate(batches):
        file_name = f"tokens-{partition_id:06}-{sequence:04}-{attempt_id}.bin"
        with filesystem.open_output_stream(f"{path}/{file_name}") as sink:
            writer = PackedWriter(sink, bit_width)
            for batch in chain([first_batch], batches):
                writer.append(*batch)
                if writer.tokens >= file_tokens:
                    break
            doc_ids = writer.finish()
        yield pa.record_batch(
            {
                "file": [file_name],
                "part": np.int32([partition_id]),
                "sequence": np.int32([sequence]),
                "first_doc_id": doc_ids[:1],
                "last_doc_id": doc_ids[-1:],
                "documents": [len(doc_ids)],
                "tokens": [writer.tokens],
            }
        )


def _read_files(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_file(f"{path}/{entry['file']}") as source:
            for doc_ids, offsets, ids in PackedReader(source).batches():
                id_lists = to_list_array(offsets - offsets[0], ids.view(np.int32))
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": entry["start"] + offsets[:-1],
                        "ids": id_lists,
                    }
                )
