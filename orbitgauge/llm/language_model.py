"""Score documents with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates of
every order. Higher orders are more reliable when their context is frequent, so each bucket has its
own weights. A bucket is defined by the length of the longest context seen in training and that
context's frequency, binned by powers of two.

The weights are fitted by expectation-maximisation: a fraction of the training documents (the deleted
split) is held out from the counts, and the weights maximise its likelihood given the retained split.
Scoring uses those weights with the counts from all training documents.
"""

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orbitgauge.llm.ngram_counts import DELETED, RETAINED, UNSEEN, Block, NgramCounts
from orbitgauge.llm.tasks import checkpoint_to_storage, to_valid_text

MAX_ORDER = 5

_FREQUENCY_CLASSES = 64
# The weights depend only on the ratios of a token's estimates. Quantising the square roots of those ratios
# to this many levels bounds the histogram size while still counting every token in the deleted split.
_LEVELS = 32
_EM_STEPS = 500
_EM_TOLERANCE = 1e-5


class InterpolatedModel:
    """Interpolated n-gram model that is fitted on the ``training`` rows of ``docs`` and scores all its rows.

    Text is split on ASCII whitespace, with A-Z lower-cased and an end token appended, so a null or
    empty text has one token. Long texts are not truncated, duplicate rows are counted every time, and
    rows where ``training`` is null are excluded from training. With no training rows, the vocabulary
    contains only the unknown token and every score is 0. Only the specified columns are read.

    Args:
        deleted_share: Fraction of the training documents held out to fit the weights.
        block_bytes: Bytes of text pre-aggregated per block before the shuffle. Does not affect results.

    Attributes:
        weights: ``weights[n, f]`` holds the mixture weights of the uniform distribution and orders 1 and up,
            used when the longest known context has order n and was seen ``2**f`` to ``2**(f + 1)`` times.
    """

    def __init__(
        self,
        docs: DataFrame,
        training: Column,
        *,
        order: int = 3,
        deleted_share: float = 0.1,
        block_bytes: int = 8 * 2**20,
        id_col: str = "doc_id",
        text_col: str = "text",
    ):
        if not 1 <= order <= MAX_ORDER:
            raise ValueError(f"The order must be from 1 to {MAX_ORDER}.")
        doc_id = F.col(id_col).cast("long")
        in_deleted_split = (
            F.pmod(F.xxhash64(doc_id), F.lit(1000)) < 1000 * deleted_share
        )
        role = F.when(
            training, F.when(in_deleted_split, DELETED).otherwise(RETAINED)
        ).otherwise(UNSEEN)
        documents = docs.select(
            doc_id.alias("doc_id"),
            role.alias("role"),
            to_valid_text(text_col).alias("text"),
        )
        self._counts = NgramCounts(documents, order, block_bytes)

        uniform = 1 / (self._counts.vocabulary_size + 1)
        build_histogram = partial(
            _count_held_out_tokens, self._counts.retained_tokens, uniform
        )
        fitted_weights = checkpoint_to_storage(
            self._counts.per_block(build_histogram, "bucket long, cell long, n long")
            .groupBy("bucket", "cell")
            .agg(F.sum("n").alias("n"))
            .groupBy("bucket")
            .applyInArrow(
                lambda histogram: _fit_bucket(histogram, order),
                "bucket long, weights array<double>",
            )
        )
        self.weights = _fill_missing_weights(dict(fitted_weights.collect()), order)

    def scores(self) -> DataFrame:
        """Return one row of scores per document.

        Returns:
            ``doc_id``; ``held_out``, true if the document was excluded from training; ``n_tokens``;
            ``n_known``, the number of its tokens seen in training; ``train_tokens``, the size of the
            training set; ``score``, the log10 probability of the text; ``base_score``, the same under
            a baseline unigram model with add-one smoothing; and ``perplexity``.
        """
        totals = self._counts.training_tokens, self._counts.vocabulary_size
        scored_docs = self._counts.per_block(
            partial(_score, self.weights, *totals),
            "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
            "base_score double, score double",
        )
        return scored_docs.withColumn(
            "perplexity", F.expr("pow(10, -score / n_tokens)")
        )


def _compute_ml_estimates(
    block: Block, total: int, counts: Iterable[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood estimate per order (0 for an unseen context)."""
    context_counts = np.full(len(block.tokens), total)
    buckets = np.zeros(len(context_counts), np.int64)
    estimates = []
    for order, ngram_counts in enumerate(counts, 1):
        if order == 1:
            # The start-of-document context has the same count as the end token: one per training document.
            num_documents = ngram_counts[-1]
        buckets = np.where(
            context_counts > 0,
            order * _FREQUENCY_CLASSES + np.frexp(context_counts)[1] - 1,
            buckets,
        )
        estimates.append(ngram_counts / np.maximum(context_counts, 1))
        context_counts = block.previous(ngram_counts, num_documents)
    return buckets, estimates


def _count_held_out_tokens(
    retained_tokens: int, uniform: float, block: Block, counts: Iterator[np.ndarray]
) -> pa.Table:
    """Count a block's tokens in the deleted split, grouped by bucket and quantised estimates."""
    in_deleted_split = block.token_roles() == DELETED
    buckets, estimates = _compute_ml_estimates(
        block, retained_tokens, (retained for retained, _ in counts)
    )
    likelihoods = np.stack(
        [
            np.full(in_deleted_split.sum(), uniform),
            *(estimate[in_deleted_split] for estimate in estimates),
        ]
    )
    codes = buckets[in_deleted_split]
    for ratios in likelihoods / likelihoods.max(axis=0):
        codes = codes * _LEVELS + np.rint(np.sqrt(ratios) * (_LEVELS - 1)).astype(
            np.int64
        )
    codes, token_counts = np.unique(codes, return_counts=True)
    buckets, cells = np.divmod(codes, _LEVELS ** len(likelihoods))
    return pa.table({"bucket": buckets, "cell": cells, "n": token_counts})


def _fit_bucket(histogram: pa.Table, order: int) -> pa.Table:
    histogram, bucket = histogram.sort_by("cell"), histogram["bucket"][0].as_py()
    levels = np.unravel_index(histogram["cell"].to_numpy(), [_LEVELS] * (order + 1))
    likelihoods = np.stack(levels[: bucket // _FREQUENCY_CLASSES + 1], axis=1) ** 2.0
    return pa.table(
        {
            "bucket": [bucket],
            "weights": [fit_mixture_weights(likelihoods, histogram["n"].to_numpy())],
        }
    )


def fit_mixture_weights(likelihoods: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights by EM, with one component per column and rows weighted by ``counts``.

    Each component gets a pseudocount of one, so that no weight drops to zero in a sparse bucket.
    """
    weights = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    for _ in range(_EM_STEPS):
        expected_counts = weights * (counts / (likelihoods @ weights) @ likelihoods) + 1
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < _EM_TOLERANCE:
            break
    return weights


def _fill_missing_weights(
    fitted_weights: Mapping[int, list[float]], order: int
) -> np.ndarray:
    """Fill each unfitted bucket from the nearest fitted bucket of its order, falling back to equal weights."""
    weights = np.zeros((order + 1, _FREQUENCY_CLASSES, order + 1))
    for length, frequency in np.ndindex(weights.shape[:2]):
        fitted_buckets = sorted(
            bucket
            for bucket in fitted_weights
            if bucket // _FREQUENCY_CLASSES == length
        )
        nearest_bucket = min(
            fitted_buckets,
            key=lambda bucket: abs(bucket % _FREQUENCY_CLASSES - frequency),
            default=None,
        )
        weights[length, frequency, : length + 1] = fitted_weights.get(
            nearest_bucket, 1 / (length + 1)
        )
    return weights


def _score(
    weights: np.ndarray,
    total: int,
    vocabulary: int,
    block: Block,
    counts: Iterator[np.ndarray],
) -> pa.Table:
    counts = [retained + deleted for retained, deleted in counts]
    buckets, estimates = _compute_ml_estimates(block, total, counts)
    component_weights = weights.reshape(-1, len(estimates) + 1).T
    token_probs = sum(
        weight[buckets] * estimate
        for weight, estimate in zip(
            component_weights, [1 / (vocabulary + 1), *estimates]
        )
    )
    sum_by_document = partial(np.add.reduceat, indices=block.offsets[:-1])
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": block.roles == UNSEEN,
            "n_tokens": np.diff(block.offsets),
            "n_known": sum_by_document(counts[0] > 0, dtype=np.int64),
            "train_tokens": np.full(len(block.roles), total),
            "base_score": sum_by_document(
                np.log10((counts[0] + 1) / (total + vocabulary + 1))
            ),
            "score": sum_by_document(np.log10(token_probs)),
        }
    )
