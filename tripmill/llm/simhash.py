"""SimHash near-duplicate detection using the bit counts of fingerprint segments.

Flipping a bit changes one segment's count by one. The Manhattan distance between two count vectors is
therefore a lower bound on the fingerprints' Hamming distance, so a range join on the vectors misses no pairs.

Counts take so few values that a single grid with cells as wide as the radius would put every point
in one cell. However, vectors within radius r differ on at most r axes. The axes are therefore grouped,
and a grid is built for each combination of r groups, with cells unbounded along those groups and of
unit width along the others. Any two vectors within the radius share a cell in at least one grid.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tripmill.functions.evaluation import evaluate_once
from tripmill.llm.batches import concat_ranges, map_columns
from tripmill.llm.corpus import (
    document_key,
    checkpoint_and_clean_shuffle,
    min_document_key,
    with_join_hint,
    to_keyed_rows,
    deduplicate_by_key,
    exclude_keys,
    text_bytes,
)
from tripmill.operators.components import label_components, contract_to_stars
from tripmill.operators.hot_keys import NUM_PARTS_COLUMN, HotKeys
from tripmill.sources.scratch import checkpointed

_HASH_SEED = 42
_PAIRS_AT_ONCE = 2**19


class SimHashGroups:
    """Connected components of documents, linked when their fingerprints differ by at most ``max_distance`` bits.

    Texts are ASCII-lowercased and shingled in full. A text shorter than a shingle forms a single shingle.
    Null texts and texts without words have fingerprint zero and are matched like any other. A component is
    identified by its minimum id, which is null only if all its ids are null. Duplicate rows each get a result,
    and rows that share only an id are treated separately. Empty input returns no rows, and extra columns are
    passed through.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 3,
        max_distance: int = 3,
        **search_options: int
    ):
        """``search_options`` is forwarded to ``find_near_duplicate_edges`` and affects performance, not results."""
        texts = docs.select(document_key(), text_bytes())
        compute_fingerprint = partial(_compute_simhash, shingle_words=shingle_words)
        self._docs = docs
        self._prints = checkpointed(
            map_columns(texts, compute_fingerprint, ["text"], "fingerprint long")
        )
        by_fingerprint = self._prints.groupBy("fingerprint")
        points = checkpointed(
            by_fingerprint.agg(min_document_key().alias("key"), F.count("*").alias("n"))
        )
        components = label_components(
            checkpoint_and_clean_shuffle(
                find_near_duplicate_edges(points, max_distance, **search_options)
            )
        )
        # Most documents have no duplicates, so they only need a lookup against the few duplicate groups.
        duplicates = checkpointed(
            points.join(
                with_join_hint(components.toDF("fingerprint", "piece")),
                "fingerprint",
                "left",
            )
            .where("n > 1 OR piece IS NOT NULL")
            .select(
                "fingerprint", "key", F.coalesce("piece", "fingerprint").alias("group")
            )
        )
        canonical_keys = duplicates.join(
            with_join_hint(
                duplicates.groupBy("group").agg(min_document_key().alias("keeper"))
            ),
            "group",
        )
        members = self._prints.join(
            with_join_hint(canonical_keys.select("fingerprint", "keeper")),
            "fingerprint",
            "left",
        )
        self._members = members.withColumn("keeper", F.coalesce("keeper", "key"))

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for each input row."""
        return self._members.select(
            "key.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
        )

    def survivors(self) -> DataFrame:
        """Return exactly one row per component, the one with the minimum id, with all input columns."""
        unique_docs = deduplicate_by_key(to_keyed_rows(self._docs), self._prints)
        return exclude_keys(
            unique_docs, self._members.where(F.col("key") != F.col("keeper"))
        )


def find_near_duplicate_edges(
    points: DataFrame,
    max_distance: int,
    segment_bits: int = 2,
    fixed_groups: int = 3,
    points_per_block: int = 512,
) -> DataFrame:
    """Return edges over distinct ``fingerprint`` values with the same components as all pairs within ``max_distance``.

    Each grid has unit width along ``fixed_groups`` groups of axes; a higher value gives more grids with
    sparser cells. Skewed cells are split into blocks, so each pair of blocks can run in a separate task.
    Tasks emit a spanning forest of the verified pairs rather than the pairs themselves.
    """
    counts = _encode_segment_counts(F.col("fingerprint"), segment_bits)
    masks = _build_grid_masks(segment_bits, fixed_groups, max_distance)
    cells = F.array(
        *(F.xxhash64(F.lit(mask), F.col("counts").bitwiseAND(mask)) for mask in masks)
    )
    encoded = points.select("fingerprint", evaluate_once(counts=counts))
    cell_points = encoded.select(F.explode(cells).alias("cell"), "fingerprint")
    salted = HotKeys(cell_points, "cell", points_per_block).apply(
        cell_points, lambda df: df, _split_into_block_pairs
    )
    by_cell = (
        salted.repartition("cell")
        .sortWithinPartitions("cell")
        .withColumn("counts", counts)
    )
    return by_cell.mapInArrow(
        partial(_verify_candidate_pairs, max_distance=max_distance),
        "node long, component long",
    )


def _split_into_block_pairs(crowded: DataFrame) -> DataFrame:
    """Split each skewed cell into blocks and create a new cell for every pair of blocks."""
    block = F.pmod(F.xxhash64("fingerprint"), NUM_PARTS_COLUMN)
    paired = crowded.withColumn(
        "other",
        F.explode(
            F.array_remove(F.sequence(F.lit(0), F.col(NUM_PARTS_COLUMN) - 1), block)
        ),
    )
    return paired.withColumn(
        "cell", F.xxhash64("cell", F.sort_array(F.array(block, "other")))
    ).drop("other")


def _compute_simhash(text: bytes, shingle_words: int) -> tuple[int]:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return (
        int.from_bytes(
            np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
        ),
    )


def _encode_segment_counts(fingerprint: Column, segment_bits: int) -> Column:
    """Replace each segment with its bit count in unary, so Manhattan distance becomes Hamming distance."""

    def encode_unary_count(shift: int) -> Column:
        count = F.bit_count(
            F.shiftrightunsigned(fingerprint, shift).bitwiseAND(2**segment_bits - 1)
        )
        return F.shiftleft(
            F.call_function("shiftleft", F.lit(1).cast("long"), count) - 1, shift
        )

    return reduce(
        lambda a, b: a.bitwiseOR(b), map(encode_unary_count, range(0, 64, segment_bits))
    )


def _build_grid_masks(
    segment_bits: int, fixed_groups: int, max_distance: int
) -> list[int]:
    """Return one bitmask per grid, selecting the segments along which its cells have unit width."""
    if segment_bits not in (2, 4, 8, 16) or fixed_groups < 1 or max_distance < 0:
        raise ValueError(
            "segments have 2, 4, 8 or 16 bits, a grid fixes a group, and distances are not negative"
        )
    segment_masks = [
        (2**segment_bits - 1) << shift for shift in range(0, 64, segment_bits)
    ]
    n_groups = fixed_groups + max_distance
    group_masks = [sum(segment_masks[i::n_groups]) for i in range(n_groups)]
    grid_masks = sorted(set(map(sum, combinations(group_masks, fixed_groups))))
    return np.array(grid_masks, np.uint64).view(np.int64).tolist()


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    def is_within_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance

    for cells, fingerprints, counts in _rebatch_by_cell(batches):
        for left, right in _iter_candidate_pairs(cells):
            in_range = is_within_distance(counts[left], counts[right])
            a, b = fingerprints[left[in_range]], fingerprints[right[in_range]]
            is_match = is_within_distance(a, b)
            if is_match.any():
                forest = contract_to_stars(
                    pd.DataFrame({"node": a[is_match], "component": b[is_match]})
                )
                yield pa.RecordBatch.from_pandas(
                    forest[forest.node != forest.component], preserve_index=False
                )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield column arrays, rebatched so that no cell spans two batches. The input must be sorted by cell."""
    remainder = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = np.hstack(
            [remainder, [column.to_numpy() for column in batch.columns]]
        )
        complete_cells, remainder = np.hsplit(
            columns, [np.searchsorted(columns[0], columns[0, -1])]
        )
        yield complete_cells
    yield remainder


def _iter_candidate_pairs(cells: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices pairing each point with the later points in its cell, in batches of bounded size."""
    indices = np.arange(len(cells))
    pair_counts = np.searchsorted(cells, cells, "right") - indices - 1
    batch_boundaries = (
        np.flatnonzero(np.diff(np.cumsum(pair_counts) // _PAIRS_AT_ONCE)) + 1
    )
    for left in np.split(indices, batch_boundaries):
        yield np.repeat(left, pair_counts[left]), concat_ranges(
            left + 1, pair_counts[left]
        )
