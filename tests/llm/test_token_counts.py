"""Test offset-based token attribution against a per-character reference that uses a second tokenizer library."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, collect_dicts
from tests.llm.corpora import create_df, edge_case_documents
from tripmill.llm.token_counts import (
    ASSIGNMENT_RULES,
    count_tokens,
    concat_fields_with_sections,
    build_line_sections,
)
from tripmill.llm.tokenizing import get_tokenizer_path

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
SECTIONED_DOCUMENT_SCHEMA = (
    "doc_id long, text string, cuts array<struct<name: string, length: int>>"
)
TEXT = "Internationalisation isn't easy:\n\n  naïve cafés, 漢字 🙂 and <|endoftext|> characteristically differ."


def expected_token_counts(
    tokenizer: Tokenizer,
    doc_id: int | None,
    text: str | None,
    sections: list | None,
    rule: str,
) -> tuple:
    text, sections = text or "", sections or []
    section_by_char = [
        i for i, (_, length) in enumerate(sections) for _ in range(length or 0)
    ] + [None] * len(text)
    sections_by_token = [
        section_by_char[start:end]
        for start, end in tokenizer.encode(text, add_special_tokens=False).offsets
    ]
    selectors = {
        "first": lambda s: s[0],
        "last": lambda s: s[-1],
        "largest_overlap": lambda s: max(s, key=s.count),
    }
    counts = Counter(map(selectors[rule], sections_by_token))
    crossing_count = sum(len(set(section_ids)) > 1 for section_ids in sections_by_token)
    return (
        doc_id,
        len(sections_by_token),
        crossing_count,
        counts[None],
        [counts[i] for i in range(len(sections))],
    )


@pytest.mark.parametrize("rule", ASSIGNMENT_RULES)
def test_assigns_tokens_to_sections_by_rule(spark, rule):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    reference_tokenizer.encode_special_tokens = True
    rng = random.Random(1)
    lengths = (None, -1, 0, 1, 1, 2, 3, 5, 9)
    texts = [*enumerate([TEXT] * 40), *edge_case_documents()]
    rows = [
        (*row, [(None, rng.choice(lengths)) for _ in range(rng.randrange(60))])
        for row in texts
    ]
    rows.append((41, TEXT, None))
    counts_df = count_tokens(
        create_df(spark, rows, SECTIONED_DOCUMENT_SCHEMA),
        F.col("cuts"),
        get_tokenizer_path(BPE_RANKS_FILE),
        rule,
    )
    actual = [
        tuple(row.values())
        for row in collect_dicts(
            counts_df.withColumn("sections", F.col("sections.n_tokens"))
        )
    ]
    assert_same_rows(
        actual, [expected_token_counts(reference_tokenizer, *row, rule) for row in rows]
    )


def test_builds_sections_from_lines_and_fields(spark):
    def collect_sections(docs_df, sections_col) -> list[tuple]:
        (row,) = collect_dicts(
            count_tokens(docs_df, sections_col, get_tokenizer_path(BPE_RANKS_FILE))
        )
        return [tuple(section.values()) for section in row["sections"]]

    line_sections = collect_sections(
        create_df(spark, [(1, "A title\nThe body text")]), build_line_sections()
    )
    assert line_sections == [("lead", 0, 8, 3), ("paragraph", 8, 21, 3)]
    text_col, sections_col = concat_fields_with_sections(
        "title", "note", "body", separator=" "
    )
    fields_df = create_df(
        spark,
        [(1, "A title", None, "The body")],
        "doc_id long, title string, note string, body string",
    )
    assert collect_sections(fields_df.withColumn("text", text_col), sections_col) == [
        ("title", 0, 8, 3),
        ("note", 8, 9, 0),
        ("body", 9, 17, 2),
    ]


def test_counts_tokens_in_very_long_whitespace_run(spark):
    docs_df = create_df(spark, [(1, " " * 2_000_000 + "end")])
    assert (
        count_tokens(
            docs_df, build_line_sections(), get_tokenizer_path(BPE_RANKS_FILE)
        ).first()["n_tokens"]
        == 2_000_000
    )
