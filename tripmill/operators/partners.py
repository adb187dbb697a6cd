"""Count distinct partners per day when pairs far outnumber the distinct keys.

To avoid shuffling one row per pair, the (owner, other, day) space is divided into blocks. Each task emits
one list per non-empty block, encoding each pair as a four-byte offset within that block.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmill.operators.tasks import runs_in_tasks

_OWNER_BITS, _OTHER_BITS, _DAY_BITS = 7, 18, 6
_PACKED_OFFSET_BITS = _OWNER_BITS + _OTHER_BITS + _DAY_BITS
_BLOCK_SCHEMA = "owners int, others int, days int, places array<int>"

_PAIRS_PER_CHUNK = 1_000_000
_NUM_ID_BUCKETS = 1024


def assign_numeric_ids(df: DataFrame, key: str) -> DataFrame:
    """Assign each distinct key a unique ID in ``number``. IDs are zero-based and nearly contiguous."""
    bucket = F.pmod(F.hash(key), F.lit(_NUM_ID_BUCKETS))
    index_in_bucket = F.row_number().over(Window.partitionBy(bucket).orderBy(key)) - 1
    return (
        df.select(key)
        .distinct()
        .withColumn("number", index_in_bucket * _NUM_ID_BUCKETS + bucket)
    )


def count_daily_partners(pairs: DataFrame) -> DataFrame:
    """Count distinct ``partners`` and first-time ``new_partners`` per ``number`` and ``date``.

    Each pair has a ``date`` and two IDs from ``assign_numeric_ids``, ``owner`` and ``other``. A pair counts
    for both members, and duplicates are allowed.
    """
    blocks = pairs.select(
        "owner", "other", F.unix_date("date").alias("day")
    ).mapInArrow(_encode_blocks, _BLOCK_SCHEMA)
    return (
        blocks.repartition("owners", "others")
        .sortWithinPartitions("owners", "others")
        .mapInArrow(
            _count_partners_in_blocks,
            "number int, day int, partners bigint, new_partners bigint",
        )
        .groupBy("number", F.date_from_unix_date("day").alias("date"))
        .agg(*(F.sum(name).alias(name) for name in ("partners", "new_partners")))
    )


@runs_in_tasks
def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        chunk.append(batch)
        if sum(map(len, chunk)) >= _PAIRS_PER_CHUNK:
            yield _blocks(pa.Table.from_batches(chunk))
            chunk = []
    if chunk:
        yield _blocks(pa.Table.from_batches(chunk))


def _blocks(pairs: pa.Table) -> pa.RecordBatch:
    owner_ids, other_ids, days = (column.to_numpy() for column in pairs.columns)
    owner_blocks, owner_offsets = _split_bits(
        np.concatenate([owner_ids, other_ids]), _OWNER_BITS
    )
    other_blocks, other_offsets = _split_bits(
        np.concatenate([other_ids, owner_ids]), _OTHER_BITS
    )
    day_blocks, days = _split_bits(np.tile(days, 2), _DAY_BITS)
    block_coords = owner_blocks, other_blocks, day_blocks - day_blocks.min()
    shape = [int(coords.max()) + 1 for coords in block_coords]
    block_codes, unique_blocks = pd.factorize(np.ravel_multi_index(block_coords, shape))
    packed = _sorted_unique(
        block_codes << _PACKED_OFFSET_BITS
        | (owner_offsets << _OTHER_BITS | other_offsets) << _DAY_BITS
        | days
    )
    block_codes, offsets = _split_bits(packed, _PACKED_OFFSET_BITS)
    offset_lists = pa.ListArray.from_arrays(
        np.searchsorted(block_codes, np.arange(len(unique_blocks) + 1)),
        offsets.astype(np.int32),
    )
    owner_blocks, other_blocks, relative_day_blocks = np.array(
        np.unravel_index(unique_blocks, shape), np.int32
    )
    return pa.record_batch(
        {
            "owners": owner_blocks,
            "others": other_blocks,
            "days": relative_day_blocks + day_blocks.min(),
            "places": offset_lists,
        }
    )


@runs_in_tasks
def _count_partners_in_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count partners across all days, processing one (owner block, other block) group at a time."""
    rows = (
        row
        for batch in batches
        for row in zip(*(c.to_numpy(zero_copy_only=False) for c in batch.columns))
    )
    for (owner_block, _), blocks in groupby(rows, itemgetter(0, 1)):
        *_, day_blocks, offset_lists = zip(*blocks)
        pair_keys, days = _split_bits(
            np.concatenate(offset_lists).astype(np.int64), _DAY_BITS
        )
        days += np.repeat(day_blocks, list(map(len, offset_lists))) << _DAY_BITS
        first_day = days.min()
        pair_keys, days = _split_bits(
            _sorted_unique(pair_keys << 32 | days - first_day), 32
        )
        group_codes, owner_days = pd.factorize(pair_keys >> _OTHER_BITS << 32 | days)
        owner_offsets, days = _split_bits(owner_days, 32)
        yield pa.record_batch(
            {
                "number": (owner_block << _OWNER_BITS | owner_offsets).astype(np.int32),
                "day": (days + first_day).astype(np.int32),
                "partners": np.bincount(group_codes),
                "new_partners": np.bincount(
                    group_codes[_first_occurrence_mask(pair_keys)],
                    minlength=len(owner_days),
                ),
            }
        )


def _split_bits(values: np.ndarray, low_bits: int) -> tuple[np.ndarray, np.ndarray]:
    return values >> low_bits, values & (2**low_bits - 1)


def _first_occurrence_mask(sorted_values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], sorted_values[1:] != sorted_values[:-1]])


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[_first_occurrence_mask(sorted_values)]
