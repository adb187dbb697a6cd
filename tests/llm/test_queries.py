"""End-to-end tests for the corpus report queries and the corpus pipeline."""

import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import (
    create_df,
    ascii_lower,
    edge_case_documents,
    random_text,
    table,
    split_words,
)
from tests.llm.test_quality import make_text
from tests.llm.test_simhash import reference_simhash
from tripmill.llm import queries, queries_sql
from tripmill.llm.corpus import read_table
from tripmill.llm.token_files import TokenFiles
from tripmill.llm.tokenizing import get_tokenizer_path

SCHEMAS = {
    "documents": "doc_id long, text string, source string",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "conversations": "conv_id long, turn long, role string, text string",
}

SQL_REFERENCES = {
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
    queries.exact_duplicates: queries_sql.EXACT_DUPLICATES,
}


def write_tables(data_dir: Path, **rows_by_table: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            table(rows_by_table.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("query", SQL_REFERENCES, ids=lambda query: query.__name__)
def test_reports_match_reference_sql(spark, tables, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{tables}/{name}.parquet'")
    actual = query(spark, tables).toArrow()
    expected = connection.sql(SQL_REFERENCES[query]).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def test_fingerprints_are_sixteen_hex_digits(spark, tables):
    texts = dict(
        collect_sorted_tuples(read_table(spark, tables, "documents"), "doc_id", "text")
    )
    fingerprints = dict(
        collect_sorted_tuples(
            queries.simhash_components(spark, tables), "doc_id", "fingerprint"
        )
    )
    assert fingerprints == {
        doc_id: f"{reference_simhash(text):016x}" for doc_id, text in texts.items()
    }


def test_quality_predictions_match_held_out_labels(spark, tables):
    scored_df = queries.quality_scores(spark, tables).join(
        read_table(spark, tables, "labels"), "doc_id"
    )
    rows = collect_dicts(scored_df)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    r["predicted"] == label
                    for r in rows
                    if r["held_out"] and r["quality"] == label
                ]
            )
            > 0.95
        )


def test_language_model_holds_out_one_seventh_and_outperforms_unigram_baseline(
    spark, tables
):
    texts = collect_sorted_tuples(
        read_table(spark, tables, "documents"), "doc_id", "text"
    )
    tokens = {doc_id: [*split_words(ascii_lower(text)), ""] for doc_id, text in texts}
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in tokens}
    counts = Counter(
        token
        for doc_id, doc_tokens in tokens.items()
        if not held_out[doc_id]
        for token in doc_tokens
    )
    total = counts.total()

    def build_expected_row(doc_id: int) -> tuple:
        train_counts = np.array([counts[token] for token in tokens[doc_id]])
        unigram_score = float(
            np.log10((train_counts + 1) / (total + len(counts) + 1)).sum()
        )
        return (
            doc_id,
            held_out[doc_id],
            len(train_counts),
            int(np.count_nonzero(train_counts)),
            total,
            unigram_score,
        )

    rows = collect_sorted_tuples(queries.language_model_scores(spark, tables))
    assert_same_rows([row[:-1] for row in rows], map(build_expected_row, tokens))
    assert (
        sum(
            score - unigram_score
            for _, is_held_out, *_, unigram_score, score in rows
            if is_held_out
        )
        > 0
    )


def test_checksums_match_reference_tokenizer(spark, tables):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    start = 0
    expected = []
    for doc_id, text in sorted(
        collect_sorted_tuples(read_table(spark, tables, "documents"), "doc_id", "text")
    ):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected.append(
            (doc_id, start, len(token_ids), zlib.crc32(token_ids.tobytes()))
        )
        start += len(token_ids)
    assert (
        sorted(collect_sorted_tuples(queries.token_file_checksums(spark, tables)))
        == expected
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.source_allotments,
        queries.simhash_components,
        queries.benchmark_contamination,
        queries.quality_scores,
        queries.repeated_passages,
        queries.language_model_scores,
        queries.exact_duplicates,
        queries.section_token_counts,
        lambda spark, data_dir: queries.compute_chat_digests(
            read_table(spark, data_dir, "conversations")
        ),
        queries.token_file_checksums,
        corpus_pipeline.run,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_tables_produce_no_rows(spark, tmp_path, query):
    assert collect_dicts(query(spark, write_tables(tmp_path))) == []


@pytest.mark.parametrize(
    "query",
    [
        queries.section_token_counts,
        queries.token_file_checksums,
        lambda spark, data_dir: queries.compute_chat_digests(
            read_table(spark, data_dir, "documents")
        ),
    ],
    ids=["counts", "files", "chat"],
)
def test_invalid_utf8_is_tokenised_as_replacement_character(spark, tmp_path, query):
    # Deliberately invalid UTF-8, paired with its expected decoded form.
    raw_df = create_df(
        spark, [(1, b"a \xff\nb"), (2, "a \ufffd\nb".encode())], "id long, raw binary"
    )
    docs = raw_df.selectExpr(
        "id AS doc_id",
        "id AS conv_id",
        "0 AS turn",
        "'assistant' AS role",
        "string(raw) AS text",
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    corrupted, replaced = collect_sorted_tuples(
        query(spark, str(tmp_path)).drop("doc_id", "conv_id", "start")
    )
    assert corrupted == replaced


@pytest.fixture
def planted(spark, tmp_path) -> str:
    """Corpus with high-quality docs 0-199, corrupted docs 700-759, duplicates of 0 and 1, and a benchmark passage in 2."""
    docs = [
        (doc_id, make_text(doc_id), "ab"[doc_id % 2])
        for doc_id in (*range(200), *range(700, 760))
    ]
    docs += [
        (300, make_text(0), "a"),
        (301, make_text(1).replace("\n", "\n\n"), None),
        docs[5],
    ]
    labels = [
        *((doc_id, 1) for doc_id in range(150)),
        (0, 1),
        (None, 1),
        (700, None),
        (701, 0),
    ]
    benchmark = [
        (1, " ".join(make_text(2).split()[3:15])),
        (2, random_text(99_999, 30)),
        (None, None),
    ]
    return write_tables(tmp_path, documents=docs, labels=labels, benchmark=benchmark)


def test_each_stage_drops_expected_documents(spark, tmp_path, planted):
    rows = collect_sorted_tuples(read_table(spark, planted, "documents")) + [
        (*row, None) for row in edge_case_documents()
    ]
    docs, id_counts_by_stage = create_df(spark, rows, SCHEMAS["documents"]), []
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs, planted)
        assert (
            result_df.columns == docs.columns or stage is corpus_pipeline.write_tokens
        )
        result_df.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        id_counts_by_stage.append(
            Counter(
                i
                for (i,) in collect_sorted_tuples(docs, "doc_id")
                if i is not None and 0 <= i <= 9003
            )
        )
    quality_filtered, deduplicated, decontaminated, mixed, written = id_counts_by_stage
    assert quality_filtered == Counter([*range(200), 300, 301, 5])
    assert deduplicated == Counter(range(200))
    assert decontaminated == deduplicated - Counter([2])
    assert (
        mixed == written
        and set(mixed) <= set(decontaminated)
        and max(mixed.values()) == 2
    )


def test_write_tokens_preserves_stored_row_order(spark, tmp_path):
    docs = create_df(
        spark, [(doc_id, random_text(doc_id, doc_id * 7 % 90)) for doc_id in range(60)]
    )
    docs.repartitionByRange(5, F.desc("doc_id")).sortWithinPartitions(
        F.desc("doc_id")
    ).write.parquet(f"{tmp_path}/mix")
    checksums_df = corpus_pipeline.write_tokens(
        spark, spark.read.parquet(f"{tmp_path}/mix"), str(tmp_path)
    )
    assert [
        row["doc_id"] for row in collect_dicts(checksums_df.orderBy("start"))
    ] == list(reversed(range(60)))


def test_pipeline_writes_token_files_to_output_directory(spark, tmp_path, planted):
    checksums_df = corpus_pipeline.run(spark, planted, output=str(tmp_path / "tokens"))
    index_df = TokenFiles(spark, str(tmp_path / "tokens")).index
    assert (
        collect_sorted_tuples(checksums_df, "doc_id", "n_tokens")
        == collect_sorted_tuples(index_df, "doc_id", "n_tokens")
        != []
    )
