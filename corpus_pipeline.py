"""Preprocess the ``documents`` table into token ids for model training.

The stages filter toxic documents, remove near-duplicates, drop documents that overlap the
benchmark, redact personal data, and tokenize the rest. Each stage consumes the full output of the
previous one, and all but the last preserve the input columns.

Every stage treats null text as empty, processes long texts without truncation, passes through extra
columns and nulls in other columns, and returns an empty result for empty input. The first two stages
treat rows that share a ``doc_id`` as one document, so they are kept or dropped together. Each stage
is checkpointed to shared storage before the next starts, so executor loss never recomputes it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitgauge.llm.decontamination import drop_contaminated
from orbitgauge.llm.near_duplicates import drop_near_duplicates
from orbitgauge.llm.queries import PIECE_MODEL, training_labels
from orbitgauge.llm.sanitisation import redact_personal_data
from orbitgauge.llm.sentence_pieces import encode_and_verify_pieces
from orbitgauge.llm.tables import read_corpus_table
from orbitgauge.llm.tasks import checkpoint_to_storage
from orbitgauge.llm.toxicity import drop_toxic


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    return drop_toxic(docs, training_labels(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def sanitise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and terms that reveal it with placeholders, and update ``n_chars`` to match."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify them with a round-trip decode."""
    return encode_and_verify_pieces(docs, PIECE_MODEL)


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", sanitise),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_storage(stage(spark, docs, sf_dir))
    return docs
