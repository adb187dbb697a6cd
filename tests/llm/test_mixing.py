"""Test source mixing by weighted fair queueing against independently computed per-source targets."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import create_df, edge_case_documents, random_text, split_words
from tripmill.llm.mixing import SourceMix, assign_round_robin_weights
from tripmill.llm.ordering import with_running_totals
from tripmill.session import changed_settings

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {"B": 5, "a": 2, "hot": 1, "mute": 5, "é": 2, None: 1}
MAX_DOC_WORDS = 30


def make_corpus() -> list[tuple]:
    rng = random.Random(1)
    sources = ["B"] * 30 + ["a"] * 250 + ["hot"] * 600 + ["é"] * 200 + [None] * 120
    rows = [
        (doc_id, random_text(doc_id, rng.randint(1, MAX_DOC_WORDS)), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        rows[0],
        rows[0],
        (None, "no id", "a"),
        (5, "id of another", "a"),
        (-1, None, "mute"),
    ]


def expected_targets(sizes: Counter, budget: float) -> dict:
    capped: set = set()
    while True:
        budget_per_weight = (budget - sum(2 * sizes[s] for s in capped)) / sum(
            WEIGHTS[s] for s in sizes if s not in capped
        )
        over_cap = {
            s
            for s in sizes
            if s not in capped and budget_per_weight * WEIGHTS[s] > 2 * sizes[s]
        }
        if not over_cap:
            return {
                s: 2 * sizes[s] if s in capped else budget_per_weight * WEIGHTS[s]
                for s in sizes
            }
        capped |= over_cap


def make_source_mix(docs, **options) -> SourceMix:
    return SourceMix(
        docs,
        assign_round_robin_weights(docs, (5, 2, 1)),
        budget_share=1.5,
        max_epochs=2,
        **options
    )


@pytest.fixture(scope="module")
def mix(spark) -> SourceMix:
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        return make_source_mix(create_df(spark, make_corpus(), SOURCE_DOCUMENT_SCHEMA))


def test_source_allocations_are_within_tolerance_of_targets(mix):
    sizes = Counter()
    sampled_words = Counter()
    rows = collect_dicts(mix.allotments())
    for _, text, source in make_corpus():
        sizes[source] += len(split_words(text))
    targets = expected_targets(sizes, 1.5 * sizes.total())
    for row in rows:
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_words[row["source"]] += row["taken"]
    assert len(rows) == len(make_corpus())
    assert sampled_words["B"] == targets["B"] == 2 * sizes["B"]
    assert all(
        abs(sampled_words[source] - target) <= 1.5 * MAX_DOC_WORDS
        for source, target in targets.items()
    )
    assert 0 <= mix.budget - sampled_words.total() < MAX_DOC_WORDS


def test_mixed_rows_match_allocations_and_every_prefix_preserves_source_shares(
    spark, mix
):
    mixed_rows = collect_dicts(mix.documents())
    allocations = collect_dicts(mix.allotments())
    assert list(mixed_rows[0]) == create_df(spark, [], SOURCE_DOCUMENT_SCHEMA).columns
    expected_copies = Counter(
        (row["doc_id"], row["size"])
        for row in allocations
        for _ in range(row["copies"])
    )
    assert (
        Counter((row["doc_id"], len(split_words(row["text"]))) for row in mixed_rows)
        == expected_copies
    )
    shares = {row["source"]: row["target"] / mix.budget for row in allocations}
    running_totals = Counter()
    for row in mixed_rows:
        running_totals[row["source"]] += len(split_words(row["text"]))
        assert all(
            abs(running_totals[source] - share * running_totals.total())
            <= 2 * MAX_DOC_WORDS
            for source, share in shares.items()
        )


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix):
    reordered_mix = make_source_mix(
        create_df(spark, make_corpus()[::-1], SOURCE_DOCUMENT_SCHEMA).repartition(5)
    )
    assert collect_dicts(reordered_mix.documents()) == collect_dicts(mix.documents())


def test_excludes_sources_without_valid_weight_and_preserves_edge_case_rows(spark):
    rows = [(*row, "odd") for row in edge_case_documents()] + [
        (1, "a b", "unweighed"),
        (2, "c", "negative"),
    ]
    weights = [("odd", 1.0), ("odd", None), ("negative", -1.0), ("absent", 3.0)]
    mix = SourceMix(
        create_df(spark, rows, SOURCE_DOCUMENT_SCHEMA),
        create_df(spark, weights, "source string, weight double"),
        9,
    )
    assert Counter(collect_sorted_tuples(mix.documents(), "doc_id", "text")) == Counter(
        row for row in edge_case_documents() if split_words(row[1])
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        totals_df = with_running_totals(
            spark.range(500), [F.desc("id")], rank=F.lit(1), total=F.col("id")
        )
    assert sorted(collect_sorted_tuples(totals_df)) == [
        (n, 500 - n, sum(range(n, 500))) for n in range(500)
    ]
