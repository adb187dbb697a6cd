"""Test streaming deduplication against a batch reference that groups all texts at once."""

from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.comparing import (
    assert_same_rows,
    list_files_with_mtime,
    collect_sorted_tuples,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    edge_case_documents,
    table,
    split_words,
)
from tripmill.llm.exact_dedup import ExactDeduplicator

FIRST_BATCH = [
    (5, "a b c"),
    (3, "ab c"),
    (4, "a\tb\nc"),
    (6, "A B C"),
    (7, "é "),
    (8, "xyz"),
    *edge_case_documents(),
]
SECOND_BATCH = [(20, " a  b  c "), (1, "xyz"), (None, "xyz"), (21, "zyx"), (22, "é")]
DECISION_COLUMNS = "doc_id", "keep_id", "group_size", "kept"


def write_batch(input_dir: Path, name: str, rows: list[tuple]) -> None:
    batch = table(rows)
    for column_name in CONFLICTING_COLUMN_NAMES:
        batch = batch.append_column(column_name, batch["text"])
    input_dir.mkdir(exist_ok=True)
    pq.write_table(batch, input_dir / f"{name}.parquet")


def expected_decisions(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups["".join(split_words(text))].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in groups.values()
        for rank, doc_id in enumerate(ids)
    ]


def test_restart_resumes_from_checkpointed_state(spark, tmp_path):
    def make_deduplicator() -> ExactDeduplicator:
        return ExactDeduplicator(
            spark, str(tmp_path / "in coming"), str(tmp_path / "state")
        )

    write_batch(tmp_path / "in coming", "b", FIRST_BATCH)
    assert_same_rows(
        collect_sorted_tuples(make_deduplicator().catch_up(), *DECISION_COLUMNS),
        expected_decisions(FIRST_BATCH),
    )
    write_batch(tmp_path / "in coming", "a", SECOND_BATCH)
    assert_same_rows(
        collect_sorted_tuples(make_deduplicator().catch_up(), *DECISION_COLUMNS),
        expected_decisions(FIRST_BATCH + SECOND_BATCH),
    )
    assert any(
        path.suffix == ".changelog"
        for path, _ in list_files_with_mtime(tmp_path / "state/checkpoint/state")
    )

    deduplicated_df = make_deduplicator().survivors()
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert Counter(collect_sorted_tuples(deduplicated_df, "doc_id")) == Counter(
        row[:1] for row in expected_decisions(FIRST_BATCH + SECOND_BATCH) if row[3]
    )


def test_hash_collisions_are_not_deduplicated_across_batches(spark, tmp_path):
    write_batch(tmp_path / "in", "b", [(1, "lone"), *FIRST_BATCH])
    write_batch(tmp_path / "in", "a", [(2, "late"), *SECOND_BATCH])
    deduplicator = ExactDeduplicator(
        spark,
        str(tmp_path / "in"),
        str(tmp_path / "state"),
        digest=F.length,
        files_per_batch=1,
    )
    assert_same_rows(
        collect_sorted_tuples(deduplicator.catch_up(), *DECISION_COLUMNS),
        expected_decisions([(1, "lone"), (2, "late"), *FIRST_BATCH, *SECOND_BATCH]),
    )


def test_empty_input_directory_produces_no_decisions(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert (
        ExactDeduplicator(spark, str(tmp_path / "in"), str(tmp_path / "state"))
        .catch_up()
        .isEmpty()
    )
