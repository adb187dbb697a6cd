"""Test the distributed n-gram model against an in-memory reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.comparing import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import create_df, ascii_lower, edge_case_documents, split_words
from tripmill.llm.ngram_model import InterpolatedModel, expectation_maximisation


def make_corpus() -> list[tuple]:
    """Generate documents in which most words are determined by the previous two."""
    rng, rows = random.Random(1), []
    for doc_id in range(400):
        words = [rng.randrange(12), rng.randrange(12)]
        for _ in range(rng.randrange(40)):
            words.append(
                (words[-1] + 5 * words[-2]) % 12
                if rng.random() < 0.7
                else rng.randrange(200)
            )
        rows.append((doc_id, " ".join(f"{rng.choice('wW')}{word}" for word in words)))
    return rows + edge_case_documents()


def is_training_doc(doc_id: int | None) -> bool:
    return doc_id is not None and doc_id >= 80


def extract_trigrams(text: str | None) -> list[tuple]:
    tokens = [None, None, *split_words(ascii_lower(text)), ""]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceModel:
    def __init__(self, texts: list[str | None], weights: list[np.ndarray]):
        self.weights = weights
        self.counts = Counter(
            trigram[-n:]
            for text in texts
            for trigram in extract_trigrams(text)
            for n in (1, 2, 3)
        )
        self.contexts = Counter(
            trigram[-n:-1]
            for text in texts
            for trigram in extract_trigrams(text)
            for n in (1, 2, 3)
        )
        self.types = sum(len(ngram) == 1 for ngram in self.counts)

    def probability(self, trigram: tuple, order: int = 3) -> float:
        if not order:
            return 1 / (self.types + 1)
        lower_order_prob = self.probability(trigram, order - 1)
        context_count = self.contexts[trigram[-order:-1]]
        weight = self.weights[order - 1][context_count.bit_length()]
        return (
            weight * self.counts[trigram[-order:]] / context_count
            + (1 - weight) * lower_order_prob
            if context_count
            else lower_order_prob
        )


@pytest.fixture(scope="module")
def model(spark) -> InterpolatedModel:
    return InterpolatedModel(
        create_df(spark, make_corpus()),
        F.col("doc_id") >= 80,
        deleted_one_in=4,
        block_tokens=700,
    )


def test_scores_match_reference_model(model):
    reference = ReferenceModel(
        [text for doc_id, text in make_corpus() if is_training_doc(doc_id)],
        model.weights,
    )

    def score_document(doc_id: int | None, text: str | None) -> tuple:
        counts = [reference.counts[trigram[-1:]] for trigram in extract_trigrams(text)]
        unigram_score = sum(
            math.log10((count + 1) / (reference.contexts[()] + reference.types + 1))
            for count in counts
        )
        score = sum(
            math.log10(reference.probability(trigram))
            for trigram in extract_trigrams(text)
        )
        return (
            doc_id,
            is_training_doc(doc_id),
            len(counts),
            sum(map(bool, counts)),
            unigram_score,
            score,
        )

    assert model.totals[1:] == (reference.contexts[()], reference.types)
    assert_same_rows(
        collect_sorted_tuples(model.scores()),
        [score_document(*row) for row in make_corpus()],
    )
    vocabulary = [
        "unknown",
        *(ngram[0] for ngram in reference.counts if len(ngram) == 1),
    ]
    for context in ((None, None), ("w1", "w2"), ("never", "seen")):
        assert sum(
            reference.probability((*context, word)) for word in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_weights_are_em_fixed_points_on_validation_texts(model, order):
    texts = [text or "" for doc_id, text in make_corpus() if is_training_doc(doc_id)]
    validation_texts = [
        text for text in texts if xxh64_intdigest(text.encode(), 42) % 4 == 0
    ]
    reference = ReferenceModel(
        [text for text in texts if text not in validation_texts], model.weights
    )
    responsibilities = Counter()
    token_counts = Counter()
    for trigram in (
        trigram for text in validation_texts for trigram in extract_trigrams(text)
    ):
        if bucket := reference.contexts[trigram[-order:-1]].bit_length():
            lower_order_mass = (
                1 - model.weights[order - 1][bucket]
            ) * reference.probability(trigram, order - 1)
            responsibilities[bucket] += 1 - lower_order_mass / reference.probability(
                trigram, order
            )
            token_counts[bucket] += 1
    assert token_counts
    for bucket, n_tokens in token_counts.items():
        assert model.weights[order - 1][bucket] == pytest.approx(
            (responsibilities[bucket] + 0.5) / (n_tokens + 1), abs=0.005
        )


def test_outperforms_unigram_baseline_on_held_out_texts(model):
    held_out = collect_dicts(model.scores().filter("doc_id BETWEEN 0 AND 79"))
    assert sum(row["score"] for row in held_out) > 0.9 * sum(
        row["unigram_score"] for row in held_out
    )


def test_scoring_shuffles_each_join_side_once(model, capsys):
    model.scores().explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_two_level_fan_out_produces_same_scores(spark, model):
    options = {"block_tokens": 1500, "fan_out": 4}
    fan_out_model = InterpolatedModel(
        create_df(spark, make_corpus()),
        F.col("doc_id") >= 80,
        deleted_one_in=4,
        **options,
    )
    assert fan_out_model.totals == model.totals
    assert_same_rows(
        collect_sorted_tuples(fan_out_model.scores()),
        collect_sorted_tuples(model.scores()),
    )


def test_empty_training_set_produces_zero_scores(spark):
    scores_df = InterpolatedModel(
        create_df(spark, [(1, "a b"), (2, None)]), F.lit(False), order=2
    ).scores()
    assert_same_rows(
        collect_sorted_tuples(scores_df),
        [(1, False, 3, 0, 0.0, 0.0), (2, False, 1, 0, 0.0, 0.0)],
    )


def test_expectation_maximisation_estimates_weights_and_fills_empty_buckets():
    weights = expectation_maximisation(
        np.array([1, 1, 3, 3]), np.array([0, 1e9] * 2), np.array([8e5, 2e5, 4e5, 6e5])
    )
    assert weights[[0, 1, 2, 3, 9]] == pytest.approx(
        [0.2, 0.2, 0.4, 0.6, 0.6], abs=1e-4
    )
