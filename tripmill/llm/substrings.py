"""Substring deduplication using anchors sampled on a difference cover.

A difference cover is a set of residues whose differences produce every residue modulo its period. For any
two equal windows, some common offset smaller than the period moves both starts to positions in the cover.
Short word n-grams, called anchors, are therefore hashed only at those positions, and every repeated window
contains a non-unique anchor. Only non-unique anchors are extended to their surrounding windows.

Neither step compares occurrences pairwise. Each aggregates by hash with a map-side combine, so a passage
that appears in a third of all documents costs no more than any other.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.batches import flat_map_rows, map_columns, word_hashes
from tripmill.llm.corpus import (
    WHITE_SPACE,
    document_key,
    checkpoint_and_clean_shuffle,
    min_document_key,
    text_bytes,
)
from tripmill.llm.ordering import with_running_totals
from tripmill.sources.scratch import checkpoint_with_metrics

_CLEANED_SCHEMA = "text binary, n_words long, n_removed long, removed array<struct<start: long, end: long>>"
_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE.encode()))

# Sparse bitmap of document positions: each entry holds the index of a 64-position block and one bit per position.
PositionBitmaps = list[dict[str, int]] | None


@dataclass(frozen=True)
class DifferenceCover:
    """Anchor sampling pattern, by default 4 of every 13 positions. A longer period gives fewer but shorter anchors."""

    period: int = 13
    residues: tuple[int, ...] = (0, 1, 3, 9)

    def __post_init__(self):
        if (
            len({(a - b) % self.period for a in self.residues for b in self.residues})
            < self.period
        ):
            raise ValueError(
                f"{self.residues} is no difference cover modulo {self.period}"
            )

    def positions(self, stop: int) -> np.ndarray:
        positions = (
            np.arange(0, stop, self.period)[:, None]
            + np.mod(self.residues, self.period)
        ).ravel()
        return positions[positions < stop]


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 20, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Remove every word window that also occurs in a document with a lower id, or earlier in the same document.

    For each row, returns ``doc_id``, the remaining ``text`` with its original whitespace, ``n_words``,
    ``n_removed`` and the ``removed`` word spans. Words are compared without normalisation, using 128-bit hashes
    of whole windows. Duplicates are detected on the input text, before any removal.

    Null text is treated as empty, texts shorter than a window are unchanged, and long texts are not truncated.
    Null ids sort last, and texts with the same id are ordered by digest. Rows with the same id and text count
    as one document, and each gets its result. Empty input returns no rows, and extra columns are ignored.
    """
    if window_words < cover.period:
        raise ValueError(
            f"a period of {cover.period} needs windows of at least as many words"
        )
    windows = _Windows(window_words, cover)
    texts = docs.select(document_key(), text_bytes())
    unique_docs, stride = _deduplicate_texts(texts)

    def join_texts(metadata: DataFrame, how: str = "inner") -> DataFrame:
        """Shuffle hash join with the metadata (a few bits per word) as the build side, to avoid sorting the texts."""
        return texts.join(metadata.hint("shuffle_hash"), "key", how)

    anchors = flat_map_rows(
        join_texts(unique_docs).select("text", "base"),
        windows.anchors,
        "anchor long, location long",
    )
    anchor_counts = anchors.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min("location").alias("location")
    )
    unique_docs = checkpoint_and_clean_shuffle(
        _with_position_bitmaps(
            unique_docs, anchor_counts.filter("n = 1"), stride, "unique_anchors"
        )
    )

    # Anchor extension and passage removal share one query plan, so they reuse the same shuffle of the texts.
    anchored_texts = join_texts(unique_docs).select("text", "base", "unique_anchors")
    candidate_windows = flat_map_rows(
        anchored_texts, windows.extensions, "high long, low long, location long"
    )
    first_occurrences = candidate_windows.groupBy("high", "low").agg(
        F.min("location").alias("location")
    )
    input_cols = ["text", "unique_anchors", "first_windows"]
    annotated_texts = join_texts(
        _with_position_bitmaps(unique_docs, first_occurrences, stride, "first_windows"),
        "left",
    ).select("key.doc_id", *input_cols)
    cleaned = map_columns(
        annotated_texts,
        partial(_remove_repeated_windows, windows),
        input_cols,
        _CLEANED_SCHEMA,
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))


def _deduplicate_texts(texts: DataFrame) -> tuple[DataFrame, int]:
    """Return the first ``key`` and the ``base`` offset of each distinct text, plus the stride between offsets.

    A location is a base offset plus a position, so a single number orders all occurrences. Later exact
    duplicates of a text need not be searched, since all their windows are repeats.
    """
    unique_docs = texts.groupBy("key.high", "key.low").agg(
        min_document_key().alias("key"), F.max(F.length("text")).alias("n")
    )
    unique_docs, (count, longest) = checkpoint_with_metrics(
        unique_docs.select("key", "n"), F.count("*"), F.max("n")
    )
    stride = 64 * ((longest or 0) // 128 + 1)
    if (count + 1) * stride >= 2**63:
        raise OverflowError(
            f"{count} texts of up to {longest} bytes have more locations than 63 bits can name"
        )
    order_by = [F.col("key.doc_id").asc_nulls_last(), "key"]
    return (
        with_running_totals(unique_docs.select("key"), order_by, base=F.lit(stride)),
        stride,
    )


def _with_position_bitmaps(
    unique_docs: DataFrame, locations: DataFrame, stride: int, output_col: str
) -> DataFrame:
    """Aggregate locations into position bitmaps and join them back to their documents."""
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("location") % 64).cast("int")
    )
    blocks = locations.groupBy(F.shiftright("location", 6).alias("run")).agg(
        F.bit_or(bit).alias("bits")
    )
    block_index = F.col("run") % (stride // 64)
    bitmaps = blocks.groupBy(((F.col("run") - block_index) * 64).alias("base")).agg(
        F.collect_list(F.struct(block_index.alias("run"), "bits")).alias(output_col)
    )
    return unique_docs.join(bitmaps, "base", "left")


class _Windows:
    """Extracts and hashes the anchors and sliding windows of a text."""

    def __init__(self, words: int, cover: DifferenceCover):
        self.words = words
        self._cover = cover
        self._anchor_words = words - cover.period + 1
        self._multipliers = (
            np.random.default_rng(0).integers(2**64, size=(words, 2), dtype=np.uint64)
            | 1
        )

    def anchors(self, text: bytes, base: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each anchor's hash and location (``base`` plus the anchor's index)."""
        words = text.split()
        starts = self._anchor_starts(len(words))
        return self._hashes(words, starts, self._anchor_words, 1)[0], base + np.arange(
            len(starts)
        )

    def extensions(
        self, text: bytes, base: int, unique_anchors: PositionBitmaps
    ) -> tuple[np.ndarray, ...]:
        """Return both 64-bit hash halves and the location of each window that contains a non-unique anchor."""
        words = text.split()
        starts = np.flatnonzero(self.candidates(len(words), unique_anchors))
        return *self._hashes(words, starts, self.words, 2), base + starts

    def candidates(self, n_words: int, unique_anchors: PositionBitmaps) -> np.ndarray:
        """Return a boolean mask of the windows that contain a non-unique anchor."""
        starts = self._anchor_starts(n_words)
        repeated_starts = starts[~_unpack_bitmaps(unique_anchors, len(starts))]
        return _build_span_mask(
            repeated_starts - (self.words - self._anchor_words),
            repeated_starts + 1,
            max(n_words - self.words + 1, 0),
        )

    def _anchor_starts(self, n_words: int) -> np.ndarray:
        return self._cover.positions(
            n_words - self._anchor_words + 1 if n_words >= self.words else 0
        )

    def _hashes(
        self, words: list[bytes], starts: np.ndarray, length: int, n_hashes: int
    ) -> np.ndarray:
        if not len(starts):
            return np.empty((n_hashes, 0), np.int64)
        ngrams = sliding_window_view(word_hashes(words), length)[starts]
        return (ngrams @ self._multipliers[:length, :n_hashes]).view(np.int64).T


def _remove_repeated_windows(
    windows: _Windows,
    text: bytes,
    unique_anchors: PositionBitmaps,
    first_windows: PositionBitmaps,
) -> tuple:
    """Remove repeated windows from a text. Later exact duplicates have no bitmaps, so all their windows are removed."""
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    n_words = len(word_starts) - 1
    is_candidate = windows.candidates(n_words, unique_anchors)
    repeated_starts = np.flatnonzero(
        is_candidate & ~_unpack_bitmaps(first_windows, len(is_candidate))
    )
    if not len(repeated_starts):
        return text, n_words, 0, []
    is_removed = _build_span_mask(
        repeated_starts, repeated_starts + windows.words, n_words
    )
    span_boundaries = np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
    byte_offsets = [0, *word_starts[span_boundaries].tolist(), len(text)]
    cleaned_text = b"".join(
        text[start:end] for start, end in zip(byte_offsets[::2], byte_offsets[1::2])
    )
    return (
        cleaned_text,
        n_words,
        int(is_removed.sum()),
        list(map(tuple, span_boundaries.reshape(-1, 2).tolist())),
    )


def _unpack_bitmaps(bitmaps: PositionBitmaps, n_positions: int) -> np.ndarray:
    blocks = np.zeros(n_positions // 64 + 1, "<i8")
    for bitmap in bitmaps or ():
        blocks[bitmap["run"]] = bitmap["bits"]
    return np.unpackbits(
        blocks.view(np.uint8), count=n_positions, bitorder="little"
    ).view(bool)


def _build_span_mask(
    starts: np.ndarray, ends: np.ndarray, n_positions: int
) -> np.ndarray:
    """Return a boolean mask of length ``n_positions`` marking the positions covered by any span."""
    start_counts = np.bincount(np.maximum(starts, 0), minlength=n_positions)[
        :n_positions
    ]
    return (
        np.cumsum(start_counts - np.bincount(ends, minlength=n_positions)[:n_positions])
        > 0
    )
