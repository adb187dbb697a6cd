"""Test the positive-unlabelled classifier's accuracy on documents with held-out labels."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.llm.corpora import create_df, edge_case_documents, random_text, split_words
from tripmill.llm.pu_learning import best_bin_prior
from tripmill.llm.quality import QualityFilter

GOOD, ALL = 700, 1000


def make_text(doc_id: int) -> str:
    """Generate synthetic sentences, deliberately corrupted in one of three ways when ``doc_id >= GOOD``."""
    rng = random.Random(doc_id)
    lines = [
        random_text(doc_id * 10 + line_no, rng.randint(8, 40)).capitalize() + "."
        for line_no in range(4)
    ]
    clean_text = "\n".join(lines)
    if doc_id < GOOD:
        return clean_text
    return (
        clean_text.replace(" ", "$$ "),
        clean_text.upper().replace(" ", "! "),
        "\n".join(lines[:1] * 9),
    )[doc_id % 3]


def ids(spark, doc_ids):
    return create_df(spark, [(doc_id,) for doc_id in doc_ids], "doc_id long")


@pytest.fixture(scope="module")
def fitted(spark) -> QualityFilter:
    docs = create_df(
        spark,
        [
            *((doc_id, make_text(doc_id)) for doc_id in range(ALL)),
            *edge_case_documents(),
        ],
    )
    return QualityFilter(
        docs, ids(spark, [*range(300), 0, None, 9001, 123456]), sample_rows=400
    )


def test_classifies_unlabelled_documents_and_estimates_prior(fitted):
    scores = dict(collect_sorted_tuples(fitted.scores()))
    assert np.mean([scores[doc_id] >= 0.5 for doc_id in range(300, GOOD)]) >= 0.98
    assert np.mean([scores[doc_id] < 0.5 for doc_id in range(GOOD, ALL)]) >= 0.98
    assert fitted.model.prior == pytest.approx(GOOD / ALL, abs=0.06)


def test_edge_case_rows_are_scored_and_blank_texts_score_zero(fitted):
    scores = collect_sorted_tuples(fitted.scores())
    assert Counter(doc_id for doc_id, _ in scores) == Counter(
        [*range(ALL), *(row[0] for row in edge_case_documents())]
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert [score for doc_id, score in scores if doc_id in (9001, 9002, 9003)] == [
        0,
        0,
        0,
    ]


def test_scores_for_new_rows_depend_only_on_text(spark, fitted):
    scores = dict(collect_sorted_tuples(fitted.scores()))
    new_scores_df = fitted.model.scores(
        create_df(spark, [(-1, make_text(0)), (0, make_text(900))])
    )
    assert_same_rows(
        collect_sorted_tuples(new_scores_df), [(-1, scores[0]), (0, scores[900])]
    )


def test_accepted_returns_rows_meeting_score_threshold(spark, fitted):
    accepted_df = fitted.accepted()
    assert accepted_df.columns == create_df(spark, []).columns
    assert collect_sorted_tuples(accepted_df, "doc_id") == collect_sorted_tuples(
        fitted.scores().filter("score >= 0.5"), "doc_id"
    )


def test_classifies_texts_with_same_structure_by_vocabulary(spark):
    texts = [
        random_text(doc_id, 80, vocabulary=60).replace("w", "wv"[doc_id >= GOOD])
        for doc_id in range(ALL)
    ]
    scores = dict(
        collect_sorted_tuples(
            QualityFilter(
                create_df(spark, list(enumerate(texts))), ids(spark, range(300))
            ).scores()
        )
    )
    assert (
        np.mean(
            [(scores[doc_id] >= 0.5) == (doc_id < GOOD) for doc_id in range(300, ALL)]
        )
        >= 0.98
    )


def test_fit_is_independent_of_row_order_and_partitioning(spark, fitted):
    docs = create_df(
        spark,
        [
            *edge_case_documents(),
            *((doc_id, make_text(doc_id)) for doc_id in reversed(range(ALL))),
        ],
    )
    refitted = QualityFilter(
        docs.repartition(5), ids(spark, range(300)), sample_rows=400
    )
    assert_same_rows(
        collect_sorted_tuples(refitted.scores()), collect_sorted_tuples(fitted.scores())
    )


def test_accepts_all_non_blank_documents_when_there_are_no_positive_labels(spark):
    accepted_df = QualityFilter(
        create_df(spark, edge_case_documents()), ids(spark, [])
    ).accepted()
    assert Counter(collect_sorted_tuples(accepted_df, "doc_id", "text")) == Counter(
        r for r in edge_case_documents() if split_words(r[1])
    )


def test_prior_is_estimated_from_bins_without_negatives():
    assert best_bin_prior(
        np.array([[0, 1], [500, 2999], [490, 2940], [10, 4060]])
    ) == pytest.approx(0.6)
