"""Per-field or per-section token counts that sum to the document's total.

Encoding sections separately produces different boundary tokens from those a model would see. Each document
is therefore encoded once, and tokens are assigned to sections by their character offsets.
"""

from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.batches import concat_ranges, map_columns
from tripmill.llm.corpus import doc_id, valid_text
from tripmill.llm.tokenizing import BYTE_BPE_PATTERN, OffsetTokenizer

# Rules for assigning a token that spans multiple sections.
ASSIGNMENT_RULES = ("first", "last", "largest_overlap")

_TOKEN_COUNTS_SCHEMA = "n_tokens long, n_crossing long, n_outside long, edges array<long>, counts array<long>"


def count_tokens(
    docs: DataFrame,
    sections: Column,
    ranks_path: str,
    rule: str = "largest_overlap",
    pattern: str = BYTE_BPE_PATTERN,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``sections`` (``name``, ``start``, ``end``, ``n_tokens``) for each row.

    The ``sections`` argument lists the ``name`` and ``length``, in code points, of consecutive parts of the text.
    ``n_crossing`` counts tokens spanning multiple sections, which are assigned by ``rule`` with ties going to
    the earlier section. ``n_outside`` counts tokens assigned to the text after the last section.

    Null text is treated as empty, long texts are not truncated, and special-token strings are encoded as
    ordinary text. Null ``sections`` means no sections, null or negative lengths count as 0, and sections are
    clipped to the end of the text. Rows are counted independently, regardless of id. Empty input returns no
    rows, and extra columns are ignored.
    """
    if rule not in ASSIGNMENT_RULES:
        raise ValueError(f"the rule must be one of {ASSIGNMENT_RULES}")
    tokenizer = OffsetTokenizer.in_tasks(docs.sparkSession, ranks_path, pattern)
    sections_df = docs.select(
        doc_id(),
        valid_text().alias("text"),
        F.coalesce(sections, F.array()).alias("parts"),
    )
    sections_df = sections_df.select(
        "doc_id",
        "text",
        F.col("parts.name").alias("names"),
        F.col("parts.length").alias("lengths"),
    )
    counts_df = map_columns(
        sections_df,
        partial(_count_section_tokens, tokenizer, rule),
        ["text", "lengths"],
        _TOKEN_COUNTS_SCHEMA,
    )

    def build_section(name: Column, index: Column) -> Column:
        start = F.get("edges", index).alias("start")
        end = F.get("edges", index + 1).alias("end")
        return F.struct(
            name.alias("name"), start, end, F.get("counts", index).alias("n_tokens")
        )

    return counts_df.withColumn("sections", F.transform("names", build_section)).drop(
        "names", "edges", "counts"
    )


def build_line_sections() -> Column:
    """Build one section per line, including its newline: ``lead`` for the first and ``paragraph`` for the rest."""

    def build_section(line: Column, index: Column) -> Column:
        name = F.when(index == 0, "lead").otherwise("paragraph")
        return F.struct(name.alias("name"), (F.length(line) + 1).alias("length"))

    return F.transform(F.split(valid_text(), "\n"), build_section)


def concat_fields_with_sections(
    *fields: str, separator: str = "\n\n"
) -> tuple[Column, Column]:
    """Return the concatenated fields (nulls as empty) and one section per field, including its trailing separator."""
    values = list(map(valid_text, fields))
    sections = (
        F.struct(
            F.lit(field).alias("name"),
            (F.length(value) + len(separator)).alias("length"),
        )
        for field, value in zip(fields, values)
    )
    return F.concat_ws(separator, *values), F.array(*sections)


def _count_section_tokens(
    tokenizer: Callable[[], OffsetTokenizer],
    rule: str,
    text: str,
    lengths: Iterable[int | None],
) -> tuple:
    _, starts, ends = tokenizer().encode(text)
    # Append an extra section to cover any remaining text.
    boundaries = np.minimum(
        np.cumsum([0, *(max(length or 0, 0) for length in lengths), len(text)]),
        len(text),
    )
    first_section = np.searchsorted(boundaries, starts, "right") - 1
    last_section = np.searchsorted(boundaries, ends, "left") - 1
    crossing_indices = np.flatnonzero(first_section != last_section)
    assignments = last_section if rule == "last" else first_section
    if rule == "largest_overlap" and len(crossing_indices):
        assignments[crossing_indices] = _assign_by_largest_overlap(
            boundaries,
            *(
                arr[crossing_indices]
                for arr in (starts, ends, first_section, last_section)
            ),
        )
    counts = np.bincount(assignments, minlength=len(boundaries) - 1)
    return len(starts), len(crossing_indices), counts[-1], boundaries[:-1], counts[:-1]


def _assign_by_largest_overlap(
    boundaries: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    first_section: np.ndarray,
    last_section: np.ndarray,
) -> np.ndarray:
    """Return the index of the section each token overlaps most, preferring the earlier section on ties."""
    n_spanned = last_section - first_section + 1
    tokens = np.repeat(np.arange(len(starts)), n_spanned)
    sections = concat_ranges(first_section, n_spanned)
    overlaps = np.minimum(ends[tokens], boundaries[sections + 1]) - np.maximum(
        starts[tokens], boundaries[sections]
    )
    return sections[
        np.lexsort((sections, -overlaps, tokens))[np.cumsum(n_spanned) - n_spanned]
    ]
