"""The trigger words that mark a text as toxic in this file are synthetic test data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from orbitgauge.llm.queries import toxicity_scores
from orbitgauge.llm.text_cnn import NetworkConfig, TextCnn
from orbitgauge.llm.toxicity import TrainingConfig, calibrate_thresholds, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_prose,
    table,
)
from tests.support import read_rows, values

SMALL = NetworkConfig(bucket_bits=14, steps=200)


def text_with_cue(seed: int, trigger: str) -> str:
    words = random_prose(seed, 30, 200)
    return " ".join([*words[: seed % 30], trigger, *words[seed % 30 :]])


def fit_model(texts: list[str], labels, config: NetworkConfig = SMALL) -> TextCnn:
    return TextCnn(config).fit(config.rows(pa.array(texts)), np.array(labels))


def test_gradients_match_finite_differences():
    model = TextCnn(NetworkConfig(bucket_bits=4, filters=2))
    labels = np.array([0, 1, 1])
    inputs = np.random.default_rng(0).standard_normal((3, *model.kernels.shape))

    def compute_loss() -> float:
        logits = (
            np.maximum((inputs * model.kernels).sum(axis=2) + model.biases, 0)
            @ model.output
            + model.intercept
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    gradients = model.gradients((inputs * model.kernels).sum(axis=2), inputs, labels)
    for tensor, gradient in zip(
        [model.kernels, model.biases, model.output, model.intercept, inputs], gradients
    ):
        loss_before = compute_loss()
        tensor += 1e-3 * gradient / np.linalg.norm(gradient)
        assert (compute_loss() - loss_before) / 1e-3 == pytest.approx(
            np.linalg.norm(gradient), rel=0.03
        )


def test_wide_filters_learn_word_order():
    labels = np.arange(1200) % 2
    texts = [
        text_with_cue(seed // 2, "grub snarl" if label else "snarl grub")
        for seed, label in enumerate(labels)
    ]
    scores = fit_model(
        texts[:1000], labels[:1000], NetworkConfig(bucket_bits=14)
    ).probabilities(pa.array(texts[1000:]))
    assert np.mean((scores > 0.5) == labels[1000:]) > 0.9


def test_detects_trigger_word_anywhere_in_long_text():
    model = fit_model(
        [text_with_cue(seed, "grub" * (seed % 2)) for seed in range(200)],
        np.arange(200) % 2,
    )
    clean, *toxic = model.probabilities(
        pa.array(["w1 " * 20_000, *("w1 " * n + "GRUB!" for n in (0, 4095, 20_000))])
    )
    assert clean < 0.1 and min(toxic) > 0.9


def test_calibrates_thresholds_per_language(spark):
    rows = [
        *[
            ("en", 0.205, 0),
            ("en", 0.9, 1),
            ("fr", 0.655, 0),
            ("fr", 0.8, 1),
            ("de", 0.05, 0),
            ("de", 0.125, 1),
        ]
        * 20,
        ("es", 0.5, 1),
        (None, 0.5, 0),
    ]
    by_language, overall = calibrate_thresholds(
        spark.createDataFrame(rows, "lang string, score double, label int")
    )
    assert values(by_language) == [("de", 0.12), ("en", 0.3), ("fr", 0.66)]
    assert overall == 0.66


def test_scores_depend_only_on_text_regardless_of_partitioning(spark):
    texts = [
        *(text_with_cue(seed, "grub" * (seed % 4 == 0)) for seed in range(400)),
        *EDGE_CASE_TEXTS,
    ]
    label_rows = [
        {"doc_id": doc_id, "toxic": int(doc_id % 4 == 0)} for doc_id in range(300)
    ]
    edge_case_label_rows = [
        {"doc_id": 0, "toxic": 0},
        {"doc_id": 1},
        {"toxic": 1},
        {"doc_id": 9999, "toxic": 1},
    ]
    labels = spark.createDataFrame(table("labels", label_rows + edge_case_label_rows))
    config = TrainingConfig(SMALL, sample_rows=60)
    serial, parallel = (
        collect_by_id(
            score_toxicity(documents(spark, texts, partitions=n), labels, config)
        )
        for n in (1, 5)
    )

    assert serial == parallel and len(serial) == len(texts)
    assert {doc_id for doc_id, row in serial.items() if row.rejected} == set(
        range(0, 400, 4)
    )
    assert (
        serial[400].score == serial[401].score
        and serial[403].score == serial[404].score
    )
    assert all(0 <= row.score <= 1 for row in serial.values())


def test_rejects_no_documents_when_labels_are_empty(spark):
    docs = documents(spark, ["grub", "grub", None], ids=[1, 1, None])
    scored = score_toxicity(
        docs, spark.createDataFrame(table("labels", [])), TrainingConfig(SMALL)
    )
    assert values(scored, "doc_id", "score", "rejected") == [
        (None, 0.0, False),
        (1, 0.0, False),
        (1, 0.0, False),
    ]


def test_job_achieves_high_f1_on_held_out_labels(spark, large_data_dir):
    scores = collect_by_id(toxicity_scores(spark, large_data_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in scores.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scores.values())
    labelled_scores = [
        (scores[row["doc_id"]], row["toxic"])
        for row in read_rows(large_data_dir, "labels")
    ]
    y_pred, y_true = np.array(
        [(row.predicted, toxic) for row, toxic in labelled_scores if row.held_out]
    ).T
    assert 2 * (y_pred & y_true).sum() / (y_pred.sum() + y_true.sum()) > 0.9
