"""Score documents for toxicity with a convolutional classifier and filter them with per-language thresholds.

The model uses only the text and is trained on a bounded sample of the labelled documents. The
remaining labelled documents are used to calibrate thresholds. The sample covers languages unevenly,
so scores are not comparable across them and each language gets the threshold that maximises its F1.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orbitgauge.llm.tasks import (
    bounded_sample,
    apply_text_udf,
    broadcast_factory,
    release_memory,
    checkpoint_to_storage,
    slice_text_batches,
    to_valid_text,
    exclude_ids,
)
from orbitgauge.llm.text_cnn import NetworkConfig, TextCnn
from orbitgauge.operators.joins import LookupTable

_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training and threshold calibration.

    Attributes:
        sample_rows: Maximum number of training documents per class.
        sample_bytes: Maximum bytes of training text per class. Texts are never truncated, and any
            text larger than a tenth of this limit is skipped.
        calibration_share: Fraction of labels held out for calibration, even when labels are scarce.
        min_class_rows: Minimum calibration rows per class needed to fit a threshold. A language with
            fewer falls back to the global threshold, or to the default if there is none.
    """

    network: NetworkConfig = NetworkConfig()
    sample_rows: int = 6000
    sample_bytes: int = 24 * 2**20
    calibration_share: float = 0.15
    min_class_rows: int = 20
    default_threshold: float = 0.3


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    label_col: str = "toxic",
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, the language's ``threshold`` and ``rejected`` for each document.

    Scores range from 0 to 1, and documents at or above the threshold are rejected. Null text is
    scored as empty, long text is not truncated, and identical texts get identical scores. A null
    language uses the global threshold. Null labels and labels with no matching document are ignored;
    conflicting labels resolve to toxic. With single-class labels all scores are equal, and with no
    labels they are 0. Duplicate rows are preserved. Only the specified columns are read.
    """
    texts_df = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(lang_col).cast("string").alias("lang"),
        to_valid_text(text_col).alias("text"),
    )
    labelled_df = checkpoint_to_storage(
        labels.select(
            F.col(id_col).alias("doc_id"),
            (F.col(label_col).cast("int") > 0).cast("int").alias("label"),
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(texts_df.select("doc_id").hint("merge"), "doc_id", "left_semi")
    )
    model, sampled_df = _fit(texts_df, labelled_df, config)
    release_memory()
    get_model = broadcast_factory(docs.sparkSession, lambda: model)
    score = apply_text_udf(
        lambda texts: pa.array(get_model().probabilities(texts)), "text", "double"
    )
    scored_df = checkpoint_to_storage(
        texts_df.select("doc_id", "lang", score.alias("score"))
    )

    holdout_df = labelled_df.join(F.broadcast(sampled_df), "doc_id", "left_anti")
    thresholds_df, global_threshold = calibrate_thresholds(
        scored_df.join(holdout_df.hint("merge"), "doc_id"), config
    )
    return (
        LookupTable(thresholds_df)
        .join(scored_df, ["lang"], "left", spread_by="doc_id")
        .select(
            "doc_id",
            "lang",
            "score",
            F.coalesce("threshold", F.lit(global_threshold)).alias("threshold"),
        )
        .withColumn("rejected", F.col("score") >= F.col("threshold"))
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", **options
) -> DataFrame:
    """Drop documents whose id is rejected by ``score_toxicity``. Keeps all columns and rows with a null id."""
    rejected_df = score_toxicity(docs, labels, id_col=id_col, **options).filter(
        "rejected"
    )
    return exclude_ids(docs, rejected_df.select("doc_id"), id_col)


def calibrate_thresholds(
    scored_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> tuple[DataFrame, float]:
    """Return the per-language and global thresholds that maximise F1, given ``lang``, ``score`` and ``label``.

    Thresholds are searched in steps of 0.01. Ties go to the threshold closest to the default.
    """
    histogram_df = scored_df.groupBy(
        "lang", F.floor(F.col("score") * _THRESHOLD_STEPS).alias("step")
    ).agg(F.sum("label").alias("toxic"), F.count("*").alias("rows"))
    # A null language represents the rollup across all languages.
    scopes = F.explode(F.array_distinct(F.array("lang", F.lit(None))))
    grid_df = histogram_df.withColumn("lang", scopes).selectExpr(
        "*", f"explode(sequence(1, {_THRESHOLD_STEPS - 1})) AS cut"
    )
    threshold = F.col("cut") / _THRESHOLD_STEPS
    sort_key = F.struct("f1", -F.abs(threshold - config.default_threshold), "cut")
    best_df = checkpoint_to_storage(
        grid_df.groupBy("lang", "cut")
        .agg(
            F.expr(
                "try_divide(2 * sum(if(step >= cut, toxic, 0)), sum(if(step >= cut, rows, 0) + toxic)) AS f1"
            ),
            F.expr("least(sum(toxic), sum(rows - toxic)) AS smaller_class"),
        )
        .filter(F.col("smaller_class") >= config.min_class_rows)
        .groupBy("lang")
        .agg(F.max_by(threshold, sort_key).alias("threshold"))
    )
    global_row = best_df.filter("lang IS NULL").first()
    return best_df.filter("lang IS NOT NULL"), (
        global_row.threshold if global_row else config.default_threshold
    )


def _fit(
    texts_df: DataFrame, labelled_df: DataFrame, config: TrainingConfig
) -> tuple[TextCnn, DataFrame]:
    """Train the model and return it with the document ids sampled for training."""
    class_counts = {0: 0, 1: 0} | dict(labelled_df.groupBy("label").count().collect())
    eligible_df = labelled_df.filter(
        f"pmod(xxhash64('calibration', doc_id), 100) >= {100 * config.calibration_share}"
    )
    clean_df, toxic_df = (
        bounded_sample(
            eligible_df.filter(F.col("label") == label),
            "doc_id",
            config.sample_rows,
            total,
        )
        for label, total in class_counts.items()
    )
    sampled_df = checkpoint_to_storage(clean_df.union(toxic_df))
    # Deduplicate texts, since duplicates would make all of their words look predictive.
    window = Window.partitionBy("label").orderBy(F.xxhash64("text"))
    train_table = (
        texts_df.join(F.broadcast(sampled_df), "doc_id")
        .select("label", "text")
        .filter(F.octet_length("text") <= config.sample_bytes / 10)
        .distinct()
        .withColumns(
            {
                "place": F.row_number().over(window),
                "bytes": F.sum(F.octet_length("text")).over(window),
            }
        )
        .filter(
            (F.col("place") <= config.sample_rows)
            & (F.col("bytes") <= config.sample_bytes)
        )
        .toArrow()
        .sort_by([("place", "ascending"), ("label", "ascending")])
    )
    labels = train_table["label"].to_numpy()
    features = [
        x
        for batch in slice_text_batches(train_table.to_batches())
        for x in config.network.rows(batch["text"])
    ]
    model = TextCnn(config.network).fit(features, labels)

    # The classes were sampled at different rates; correct the intercept to match the prior of the full label set.
    rates = [
        (count + 1) / (total + 1)
        for count, total in zip(np.bincount(labels, minlength=2), class_counts.values())
    ]
    model.intercept += math.log(rates[0] / rates[1]) if len(labels) else -math.inf
    return model, sampled_df.select("doc_id")
