"""Document scoring with an n-gram language model smoothed by deleted interpolation.

Each order's relative frequency is interpolated with the estimate of the next lower order, down to a
uniform distribution. Interpolation weights depend on the context count, bucketed by powers of two. They
are fitted by expectation-maximisation on a held-out fold of the training documents, using counts that
exclude that fold (Jelinek and Mercer, 1980). Scoring then uses the full counts.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.corpus import text_or_empty
from tripmill.llm.ngram_counts import (
    COUNTED,
    DELETED,
    SCORED_ONLY,
    BlockCounts,
    NgramCounts,
    CorpusTotals,
)

_NUM_BUCKETS = 64
# Held-out tokens are binned by likelihood ratio, in steps of about 2%.
_STEPS_PER_DOUBLING = 32
_MAX_ITERATIONS = 1000
_SCORE_SCHEMA = "doc_id long, learned boolean, n_tokens long, n_known long, unigram_score double, score double"


class InterpolatedModel:
    """An n-gram model that trains on the documents matching ``learn_from`` and scores all documents.

    Tokens are the ASCII-lowercased words plus one end token per document. Rare n-grams are not pruned.
    One in ``deleted_one_in`` training texts is held out to fit the weights. The split is by text hash, so
    exact duplicates cannot leak across it. The fitted weights are stored in ``weights[order - 1][bucket]``.

    Null text is treated as empty and has only the end token; long texts are not truncated. Rows where
    ``learn_from`` is null are scored but not trained on. Ids are passed through, and duplicate rows are each
    counted and scored. Without training data, all scores are 0. Empty input returns no rows, and extra
    columns are ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        learn_from: Column,
        order: int = 3,
        deleted_one_in: int = 10,
        **sizes: int
    ):
        """Fit the model. ``sizes`` is forwarded to ``NgramCounts`` and affects performance, not scores."""
        if order < 1 or deleted_one_in < 2:
            raise ValueError(
                "a model has an order of 1 or more, and keeps more texts than none"
            )
        is_held_out = F.pmod(F.xxhash64(text_or_empty()), F.lit(deleted_one_in)) == 0
        role = F.when(
            learn_from, F.when(is_held_out, DELETED).otherwise(COUNTED)
        ).otherwise(SCORED_ONLY)
        self._counts = NgramCounts(docs, role, order, **sizes)
        self.totals = self._counts.totals
        self.weights: list[np.ndarray] = []
        for _ in range(order):
            self.weights.append(expectation_maximisation(*self._held_out_counts()))

    def scores(self) -> DataFrame:
        """Return the log10 probability of each row's text as ``score``.

        The other columns are ``doc_id``, ``learned`` (whether the row was used for training), ``n_tokens``,
        ``n_known`` (tokens seen in training) and ``unigram_score`` (a baseline with add-one smoothing).
        """
        return self._counts.per_block(
            partial(_score_documents, tuple(self.weights), self.totals), _SCORE_SCHEMA
        )

    def _held_out_counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return buckets, likelihood ratios and the held-out token count of each pair, for the next order.

        These are sufficient statistics for the weights, with a few thousand per bucket regardless of corpus size.
        """
        count_ratios = partial(
            _ratio_counts, tuple(self.weights), self._counts.totals_without_deleted
        )
        ratio_counts = self._counts.per_deleted_block(
            count_ratios, "bucket long, step double, tokens long"
        )
        table = ratio_counts.groupBy("bucket", "step").sum("tokens").toArrow()
        buckets, steps, token_counts = map(
            np.asarray, table.sort_by([("bucket", "ascending"), ("step", "ascending")])
        )
        return buckets, np.exp2(steps / _STEPS_PER_DOUBLING), token_counts


def expectation_maximisation(
    buckets: np.ndarray, ratios: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit each bucket's weight for the higher-order estimate from held-out likelihood ratios.

    A pseudocount of 0.5 on each side keeps weights strictly between 0 and 1. Empty buckets are
    interpolated from their neighbours.
    """
    bucket_totals = np.bincount(buckets, token_counts, _NUM_BUCKETS)
    weights = np.full(_NUM_BUCKETS, 0.5)
    for _ in range(_MAX_ITERATIONS):
        weighted_ratios = weights[buckets] * ratios
        expected_counts = np.bincount(
            buckets,
            token_counts * weighted_ratios / (weighted_ratios + 1 - weights[buckets]),
            _NUM_BUCKETS,
        )
        weights, prev_weights = (expected_counts + 0.5) / (bucket_totals + 1), weights
        if np.abs(weights - prev_weights).max() < 1e-9:
            break
    nonempty = np.flatnonzero(bucket_totals)
    return (
        np.interp(np.arange(_NUM_BUCKETS), nonempty, weights[nonempty])
        if len(nonempty)
        else weights
    )


def _bucket_index(context_counts: np.ndarray) -> np.ndarray:
    """Return the bit length of each context count."""
    return np.frexp(context_counts)[1].astype(np.int64)


def _probabilities(
    weights: Sequence[np.ndarray], totals: CorpusTotals, evidence: BlockCounts
) -> np.ndarray:
    """Compute token probabilities from the fitted orders. Unseen contexts back off to the next lower order."""
    probs = np.full(evidence.lengths.sum(), 1 / (totals.types + 1))
    for bucket_weights, ngram_counts, context_counts in zip(
        weights, evidence.counts, evidence.contexts
    ):
        weight = np.where(
            context_counts > 0, bucket_weights[_bucket_index(context_counts)], 0
        )
        probs += weight * (ngram_counts / np.maximum(context_counts, 1) - probs)
    return probs


def _ratio_counts(
    weights: Sequence[np.ndarray], totals: CorpusTotals, evidence: BlockCounts
) -> pa.Table:
    ngram_counts = evidence.counts[len(weights)]
    context_counts = evidence.contexts[len(weights)]
    is_seen = context_counts > 0
    ratios = (
        ngram_counts[is_seen]
        / context_counts[is_seen]
        / _probabilities(weights, totals, evidence)[is_seen]
    )
    with np.errstate(divide="ignore"):
        steps = np.rint(np.log2(ratios) * _STEPS_PER_DOUBLING)
    token_bins = pa.table(
        {"bucket": _bucket_index(context_counts[is_seen]), "step": steps}
    )
    bin_counts = token_bins.group_by(["bucket", "step"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return bin_counts.rename_columns({"count_all": "tokens"})


def _score_documents(
    weights: Sequence[np.ndarray], totals: CorpusTotals, evidence: BlockCounts
) -> pa.Table:
    sum_by_document = partial(
        np.add.reduceat, indices=np.cumsum(evidence.lengths) - evidence.lengths
    )
    unigram_counts = evidence.counts[0]
    return pa.table(
        {
            "doc_id": evidence.doc_ids,
            "learned": np.full(len(evidence.lengths), evidence.role != SCORED_ONLY),
            "n_tokens": evidence.lengths,
            "n_known": sum_by_document(np.sign(unigram_counts)),
            "unigram_score": sum_by_document(
                np.log10((unigram_counts + 1) / (totals.tokens + totals.types + 1))
            ),
            "score": sum_by_document(
                np.log10(_probabilities(weights, totals, evidence))
            ),
        }
    )
