import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orbitgauge.llm.language_model import InterpolatedModel, fit_mixture_weights
from orbitgauge.llm.queries import language_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_prose,
    spaced_words,
)
from tests.support import read_rows, values

START, END = object(), object()


class ReferenceModel:
    """Pure-Python reference implementation of the interpolated n-gram model."""

    def __init__(self, texts, order=3):
        self.order = order
        self.counts = Counter(
            ngram for text in texts for ngrams in self.ngrams(text) for ngram in ngrams
        )
        self.contexts = Counter()
        for ngram, count in self.counts.items():
            self.contexts[ngram[:-1]] += count
        self.vocabulary = [ngram[0] for ngram in self.counts if len(ngram) == 1]

    def ngrams(self, text):
        tokens = [START] * self.order + spaced_words(text) + [END]
        ends = range(self.order + 1, len(tokens) + 1)
        return [
            tuple(tuple(tokens[end - n : end]) for n in range(1, self.order + 1))
            for end in ends
        ]

    def evidence(self, ngrams):
        with_known_context = [ngram for ngram in ngrams if self.contexts[ngram[:-1]]]
        bucket = (
            len(with_known_context),
            self.contexts[with_known_context[-1][:-1]].bit_length() - 1,
        )
        estimates = (
            self.counts[ngram] / self.contexts[ngram[:-1]]
            for ngram in with_known_context
        )
        return bucket, [1 / (len(self.vocabulary) + 1), *estimates]

    def probability(self, ngrams, weights):
        bucket, estimates = self.evidence(ngrams)
        return sum(
            weight * estimate for weight, estimate in zip(weights[bucket], estimates)
        )


@pytest.fixture(scope="module")
def texts():
    phrases = [" ".join(random_prose(seed, 4, 300)) for seed in range(400)]
    return [
        *EDGE_CASE_TEXTS,
        *(
            " ".join(phrases[int(word[1:])] for word in random_prose(-seed, 12, 400))
            for seed in range(600)
        ),
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    return InterpolatedModel(
        documents(spark, texts), F.col("doc_id") % 5 != 4, block_bytes=20_000
    )


def test_scores_match_reference_model(model, texts):
    reference = ReferenceModel(
        [text for doc_id, text in enumerate(texts) if doc_id % 5 != 4]
    )
    total = reference.contexts[()]
    scores = collect_by_id(model.scores())
    assert len(scores) == len(texts)
    for doc_id, row in scores.items():
        counts = Counter(reference.ngrams(texts[doc_id]))
        n_known = sum(n for ngrams, n in counts.items() if reference.counts[ngrams[0]])
        assert row[1:5] == (doc_id % 5 == 4, counts.total(), n_known, total)
        smoothed_total = total + len(reference.vocabulary) + 1
        base = sum(
            n * math.log10((reference.counts[ngrams[0]] + 1) / smoothed_total)
            for ngrams, n in counts.items()
        )
        score = sum(
            n * math.log10(reference.probability(ngrams, model.weights))
            for ngrams, n in counts.items()
        )
        assert (row.base_score, row.score) == pytest.approx((base, score), rel=1e-9)


def test_probabilities_sum_to_one_for_any_context(model, texts):
    reference = ReferenceModel(texts[8:])
    for context in [
        (START, START),
        tuple(texts[9].split()[:2]),
        ("unknown", "w1"),
        ("w1", "unknown"),
    ]:
        ngrams_per_word = (
            [(*context, word)[-n:] for n in (1, 2, 3)]
            for word in [*reference.vocabulary, "unknown"]
        )
        assert sum(
            reference.probability(ngrams, model.weights) for ngrams in ngrams_per_word
        ) == pytest.approx(1)


def test_weights_approximate_per_token_fit(spark, model, texts):
    train_rows = (
        spark.range(len(texts))
        .filter("id % 5 != 4")
        .selectExpr("id", "pmod(xxhash64(id), 1000) < 100")
        .collect()
    )
    reference = ReferenceModel(
        [texts[doc_id] for doc_id, is_dev in train_rows if not is_dev]
    )
    buckets = {}
    for ngrams, n in Counter(
        g
        for doc_id, is_dev in train_rows
        if is_dev
        for g in reference.ngrams(texts[doc_id])
    ).items():
        bucket, estimates = reference.evidence(ngrams)
        buckets.setdefault(bucket, []).append([n, *estimates])
    assert len(buckets) > 8
    for bucket, rows in buckets.items():
        counts = np.array(rows)[:, 0]
        likelihoods = np.array(rows)[:, 1:]
        actual = model.weights[bucket][: bucket[0] + 1]
        expected = fit_mixture_weights(likelihoods, counts)
        assert actual == pytest.approx(expected, abs=0.1)


def test_expectation_maximisation_recovers_known_mixture():
    components = np.random.default_rng(0).dirichlet(np.full(30, 0.3), 3).T
    assert fit_mixture_weights(
        components, 1e6 * components @ [0.6, 0.3, 0.1]
    ) == pytest.approx([0.6, 0.3, 0.1], abs=1e-3)


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    docs = documents(spark, ["a b", "a b", None], ids=[1, 1, None])
    scores = InterpolatedModel(docs, F.lit(None).cast("boolean"), order=2).scores()
    assert values(scores, "doc_id", "held_out", "n_tokens", "n_known", "score") == [
        (None, True, 1, 0, 0.0),
        (1, True, 3, 0, 0.0),
        (1, True, 3, 0, 0.0),
    ]


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    scores = collect_by_id(language_scores(spark, data_dir))
    assert set(scores) == {row["doc_id"] for row in read_rows(data_dir, "documents")}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 7 == 2)
        for doc_id, row in scores.items()
    )
    assert (
        sum(row.score - row.base_score for row in scores.values() if row.held_out) > 0
    )
