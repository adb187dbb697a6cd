"""Test anchor-based substring deduplication against a brute-force reference that tracks every window."""

import pytest

from tests.comparing import assert_same_rows, collect_dicts
from tests.llm.corpora import create_df, edge_case_documents, random_text, split_words
from tripmill.llm.substrings import DifferenceCover, remove_repeated_passages


def make_corpus() -> list[tuple]:
    """Build text pairs sharing exactly one window at every pair of offsets in the period, plus self-repeating texts."""
    texts = [
        f"{random_text(1000 * side + pair, offset)} {random_text(5000 + pair, 20)} {random_text(7000 + 1000 * side + pair, pair % 3)}"
        for pair in range(169)
        for side, offset in enumerate(divmod(pair, 13))
    ]
    texts += [f"{n} {random_text(1, 19)} {n}" for n in "ab"]
    texts += [
        "again " * 70,
        random_text(2, 30) + " " + random_text(2, 30),
        "short copy",
        "short copy",
        *[random_text(3, 25)] * 3,
    ]
    texts += [random_text(seed, 3000, vocabulary=2) for seed in range(3)]
    texts += [random_text(9007, 40), " ".join(random_text(9006, 30_000).split()[-25:])]
    return [
        *((i * 7 % 1009, text) for i, text in enumerate(texts)),
        *edge_case_documents(),
    ]


def expected_results(window: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(make_corpus()), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        remaining_words = [word for i, word in enumerate(words) if i not in removed]
        results[doc_id, text] = (
            doc_id,
            len(words),
            len(removed),
            " ".join(remaining_words),
            str(sorted(removed)),
        )
    return [results[row] for row in make_corpus()]


@pytest.mark.parametrize(
    "window, cover", [(20, DifferenceCover()), (7, DifferenceCover(7, (0, 1, 3)))]
)
def test_removes_exactly_the_repeated_windows(spark, window, cover):
    def summarize(row: dict) -> tuple:
        removed = [
            i for span in row["removed"] for i in range(span["start"], span["end"])
        ]
        return (
            row["doc_id"],
            row["n_words"],
            row["n_removed"],
            " ".join(split_words(row["text"])),
            str(removed),
        )

    cleaned_df = remove_repeated_passages(
        create_df(spark, make_corpus()), window, cover
    )
    assert_same_rows(
        map(summarize, collect_dicts(cleaned_df)), expected_results(window)
    )


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = create_df(
        spark,
        [(1, random_text(1, 20)), (2, f" Title\n\n{random_text(1, 20)} last\twords\n")],
    )
    texts = {
        row["doc_id"]: row["text"]
        for row in collect_dicts(remove_repeated_passages(docs_df))
    }
    assert texts == {1: random_text(1, 20), 2: " Title\n\nlast\twords\n"}


def test_rejects_invalid_difference_cover_and_short_window(spark):
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(13, (0, 1, 3))
    with pytest.raises(ValueError, match="at least as many words"):
        remove_repeated_passages(create_df(spark, []), window_words=12)
