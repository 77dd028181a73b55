"""Corpus jobs. Each applies one operator to a full table in a data directory and returns per-row results."""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orbitgauge.llm import spans
from orbitgauge.llm.arrays import from_list_array
from orbitgauge.llm.decontamination import find_contamination
from orbitgauge.llm.language_model import InterpolatedModel
from orbitgauge.llm.lsh_forest import ForestConfig
from orbitgauge.llm.near_duplicates import find_near_duplicate_groups
from orbitgauge.llm.neighbours import HashIndexConfig, find_nearest_neighbours
from orbitgauge.llm.personal_data import IDENTIFIER_KINDS
from orbitgauge.llm.sanitisation import SanitisationPolicy, sanitise
from orbitgauge.llm.secret_scan import PATTERN_KINDS, SecretRules, find_secrets
from orbitgauge.llm.sentence_pieces import encode_and_verify_pieces
from orbitgauge.llm.sharding import assign_shards
from orbitgauge.llm.tables import read_corpus_table
from orbitgauge.llm.tasks import in_fold
from orbitgauge.llm.token_files import write_token_files
from orbitgauge.llm.toxicity import TrainingConfig, score_toxicity
from orbitgauge.sources.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Per-record storage overhead in a shard, in bytes.
_RECORD_OVERHEAD = 16


def secret_findings(
    spark: SparkSession, data_dir: str, rules: SecretRules = SecretRules()
) -> DataFrame:
    """Report secrets per document: counts and a digest of known-pattern matches, plus all detected spans."""
    findings_df = find_secrets(_read_documents(spark, data_dir), rules)
    return findings_df.select(
        "doc_id", *_span_summary_columns("secrets", PATTERN_KINDS)
    )


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window: int = 13
) -> DataFrame:
    """Measure each document's benchmark contamination and summarise the matching benchmark items."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        _read_documents(spark, data_dir), benchmark_df, window=window
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_scores(spark: SparkSession, data_dir: str, order: int = 3) -> DataFrame:
    """Score each document's likelihood under an n-gram model trained on six of seven corpus folds."""
    return InterpolatedModel(
        _read_documents(spark, data_dir), ~in_fold("doc_id", 7, 2), order=order
    ).scores()


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer: str = BYTE_TOKENIZER,
    end_id: int = 2,
) -> DataFrame:
    """Write the corpus as bit-packed token files and summarise each document as stored."""
    output_path = out_dir or new_scratch_path(spark, "tokens")
    stored_df = write_token_files(
        _read_documents(spark, data_dir), output_path, tokenizer, end_id=end_id
    ).documents()
    return stored_df.select("doc_id", "start", *_token_summary_columns("ids"))


def personal_data_findings(
    spark: SparkSession,
    data_dir: str,
    policy: SanitisationPolicy = SanitisationPolicy(),
) -> DataFrame:
    """Report PII per document: counts and a digest of the identifiers, plus all spans to redact."""
    findings_df = sanitise(_read_documents(spark, data_dir), policy)
    return findings_df.select(
        "doc_id", *_span_summary_columns("personal_data", IDENTIFIER_KINDS)
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot so that shard row counts differ by at most one.

    ``law`` identifies this balancing guarantee. ``grown_shard`` is null because, with row balancing,
    a document's shard on a larger hash ring also depends on the other documents.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + _RECORD_OVERHEAD
    records_df = _read_documents(spark, data_dir).select(
        "doc_id", size.alias("size"), F.crc32(text).alias("text_crc32")
    )
    sharded_df = assign_shards(records_df, shards)
    return sharded_df.selectExpr(
        *records_df.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def embedding_neighbours(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    index: HashIndexConfig = HashIndexConfig(),
) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of each vector whose id is divisible by 50."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings_df.filter("vec_id % 50 = 0"), embeddings_df, k, index
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, training: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Score each document's toxicity and classify it with both the default and the per-language threshold."""
    scored_df = score_toxicity(
        _read_documents(spark, data_dir, "lang"),
        training_labels(spark, data_dir),
        training,
    )
    predicted = (F.col("score") >= training.default_threshold).cast("int")
    return scored_df.select(
        "doc_id",
        _is_label_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "rejected",
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, model: str = PIECE_MODEL
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they round-trip to the original text."""
    return encode_and_verify_pieces(_read_documents(spark, data_dir), model)


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    percent: int = 75,
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep from each group."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), percent=percent, forest=forest
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the labels. A quarter is held out to measure accuracy."""
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_label_held_out())


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )


def _is_label_held_out() -> Column:
    return in_fold("doc_id", 4, 2)


def _span_summary_columns(spans_col: str, kinds: tuple[str, ...]) -> list[Column]:
    return [
        *(
            F.size(spans.filter_by_kind(spans_col, [kind]))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(spans.format_spans(spans.filter_by_kind(spans_col, kinds)), 256).alias(
            "base_sha256"
        ),
        spans.format_spans(spans_col).alias("spans"),
    ]


def _token_summary_columns(ids_col: str) -> list[Column]:
    @F.arrow_udf("long")
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        offsets, values = from_list_array(id_lists)
        checksums = [
            zlib.crc32(values[start:end].astype("<u4"))
            for start, end in zip(offsets, offsets[1:])
        ]
        return pa.array(checksums, pa.int64())

    return [
        F.size(ids_col).cast("long").alias("n_tokens"),
        compute_checksums(ids_col).alias("ids_crc32"),
    ]
