"""Test the prefix-filtered join against a brute-force sliding-window search."""

import math
import re
from collections import Counter

import pytest

from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.llm.corpora import create_df, ascii_lower, edge_case_documents, random_text
from tripmill.llm.decontamination import ContaminationDetector

BENCHMARK_SCHEMA = "item_id long, text string"

# Synthetic benchmark items.
BENCHMARK = [
    (2, random_text(1, 25)),
    (10, random_text(1, 12) + " and then something else"),
    (3, "What is the ÉCLAIR made of?"),
    (3, random_text(2, 10)),
    (4, "One"),
    (5, None),
    (6, "?!"),
    (7, " ".join(["la"] * 11)),
    (None, random_text(3, 15)),
    (8, random_text(9008, 11)),
    (8, random_text(9008, 11)),
    (9, " ".join(random_text(9006, 30_000).split()[-10:])),
]


def make_corpus() -> list[tuple]:
    words = random_text(1, 25).split()
    texts = [
        f"{random_text(20, 30)} {random_text(1, 25)} {random_text(21, 5)} {random_text(1, 10)}",
        " ".join(words[3:12]),
        " ".join(words[15:]),
        "--".join(words[:14]).upper(),
        " ".join(reversed(words)),
        " ".join([*words[:6], "changed", *words[7:14]]),
        "so, what IS the Éclair made of",
        "what is the éclair made of",
        " ".join(["la"] * 40),
        f"{random_text(2, 10)}_{random_text(3, 15)}",
        *(random_text(seed, 60, vocabulary=3) for seed in range(30, 40)),
    ]
    return [*enumerate(texts), *edge_case_documents()]


def expected_report(items: list[tuple], min_containment: float = 1.0) -> list[tuple]:
    def extract_words(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    def matches_window(span: list[str], window: list[str]) -> bool:
        if min_containment == 1 or len(window) == 1:
            return span == window
        shared_bigrams = sum(
            span[i : i + 2] == window[i : i + 2] for i in range(len(window) - 1)
        )
        return shared_bigrams >= math.ceil(min_containment * (len(window) - 1))

    item_words = [(item_id, extract_words(text)) for item_id, text in items]
    windows = [
        (item_id, w[start : start + 10])
        for item_id, w in item_words
        if w
        for start in range(max(len(w) - 9, 1))
    ]
    report = []
    for doc_id, text in make_corpus():
        words = extract_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for item_id, window in windows:
            for start in range(len(words) - len(window) + 1):
                if matches_window(words[start : start + len(window)], window):
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
        report.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return report


@pytest.fixture(scope="module")
def leaks(spark) -> ContaminationDetector:
    return ContaminationDetector(
        create_df(spark, make_corpus()), create_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )


def test_finds_all_matches_without_python_udfs(leaks):
    report_df = leaks.report()
    assert_same_rows(collect_sorted_tuples(report_df), expected_report(BENCHMARK))
    assert not re.search(
        "Python|Pandas|InArrow",
        report_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_spans_report_match_positions(leaks):
    assert collect_sorted_tuples(leaks.spans().where("doc_id = 6")) == [
        (6, 1, 7, "what is the Éclair made of", 3)
    ]


def test_clean_documents_preserves_columns_and_duplicates(spark, leaks):
    clean_df = leaks.clean_documents()
    expected_rows = [
        row
        for row, (_, _, n_matched, _) in zip(make_corpus(), expected_report(BENCHMARK))
        if not n_matched
    ]
    assert Counter(collect_sorted_tuples(clean_df, "doc_id", "text")) == Counter(
        expected_rows
    )
    assert clean_df.columns == create_df(spark, []).columns


@pytest.mark.parametrize(
    "options", [{"block_bytes": 12_000}, {"min_containment": 0.75}]
)
def test_block_splitting_and_partial_containment_find_all_matches(spark, options):
    items = [*BENCHMARK, (11, random_text(30, 20, vocabulary=3))]
    report_df = ContaminationDetector(
        create_df(spark, make_corpus()),
        create_df(spark, items, BENCHMARK_SCHEMA),
        **options,
    ).report()
    assert_same_rows(
        collect_sorted_tuples(report_df),
        expected_report(items, options.get("min_containment", 1.0)),
    )


def test_empty_benchmark_produces_no_matches(spark):
    report_df = ContaminationDetector(
        create_df(spark, make_corpus()), create_df(spark, [], BENCHMARK_SCHEMA)
    ).report()
    assert_same_rows(collect_sorted_tuples(report_df), expected_report([]))
