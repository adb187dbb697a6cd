"""Compute corpus-wide n-gram counts and map them back to each occurrence.

Documents are grouped into blocks. Each block counts its n-grams locally and requests their global totals.

N-grams are identified by 64-bit hashes. With 10^13 n-grams, one in two million collides and shares a count.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.batches import split_batches, word_hashes
from tripmill.llm.compressing import (
    compress_ints,
    packed_ascending,
    unpacked,
    unpacked_ascending,
)
from tripmill.llm.corpus import doc_id, checkpoint_and_clean_shuffle, text_bytes
from tripmill.llm.hash_totals import (
    REQUEST_SCHEMA,
    lookup_totals,
    build_requests,
    unpack_totals,
)
from tripmill.sources.scratch import checkpoint_with_metrics

# Document roles. Deleted documents are counted too, but can also be scored against counts that exclude them.
COUNTED, DELETED, SCORED_ONLY = range(3)

_BLOCK_SCHEMA = "role long, doc_ids array<long>, n_tokens long, lengths binary, vocabulary binary, codes binary"

# Words are never empty, so this sentinel cannot collide with one.
_END_TOKEN = b""
_START_HASH = np.uint64(0x2545F4914F6CDD1D)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class CorpusTotals(NamedTuple):
    """Number of documents, tokens and distinct tokens (types) in the counted corpus."""

    documents: int
    tokens: int
    types: int


class BlockCounts(NamedTuple):
    """A block's documents with, for each order, the counts of the n-gram ending at each token and of its context."""

    role: int
    doc_ids: pa.Array
    lengths: np.ndarray
    counts: list[np.ndarray]
    contexts: list[np.ndarray]


class NgramCounts:
    """Counts n-grams up to ``order``. Each task holds one block, or one shard with a similar number of n-grams."""

    def __init__(
        self,
        docs: DataFrame,
        role: Column,
        order: int,
        block_tokens: int = 1_000_000,
        fan_out: int = 1000,
    ):
        texts = docs.select(role.alias("role"), doc_id(), text_bytes())
        blocks = texts.mapInArrow(
            partial(_group_into_blocks, block_tokens), _BLOCK_SCHEMA
        )
        self._blocks = _assign_block_ids(blocks)
        role_totals = (
            self._blocks.groupBy("role")
            .agg(F.sum(F.size("doc_ids")), F.sum("n_tokens"))
            .collect()
        )
        n_docs, n_tokens = (
            defaultdict(int, {row[0]: row[i] for row in role_totals}) for i in (1, 2)
        )
        shards = max(
            math.ceil(sum(n_tokens.values()) / block_tokens),
            min(_get_shuffle_partitions(docs), fan_out),
        )
        responses = [self._answered(n, shards, fan_out) for n in range(1, order + 1)]
        self._answers = reduce(DataFrame.union, responses)
        types, retained_types = (
            responses[0].agg(F.sum("distinct"), F.sum("second_distinct")).first()
        )
        self.totals = CorpusTotals(
            n_docs[COUNTED] + n_docs[DELETED],
            n_tokens[COUNTED] + n_tokens[DELETED],
            types or 0,
        )
        self.totals_without_deleted = CorpusTotals(
            n_docs[COUNTED], n_tokens[COUNTED], retained_types or 0
        )

    def per_block(
        self, func: Callable[[BlockCounts], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block, using the full corpus counts."""
        responses = self._answers.select("asker", "order", "shard", "totals")
        return _map_block_counts(self._blocks, responses, self.totals, func, schema)

    def per_deleted_block(
        self, func: Callable[[BlockCounts], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block of deleted documents, using counts that exclude all deleted documents."""
        blocks = self._blocks.filter(F.col("role") == DELETED)
        responses = self._answers.selectExpr(
            "asker", "order", "shard", "second_totals AS totals"
        )
        non_empty_responses = responses.filter(F.length("totals") > 0)
        return _map_block_counts(
            blocks, non_empty_responses, self.totals_without_deleted, func, schema
        )

    def _answered(self, order: int, shards: int, fan_out: int) -> DataFrame:
        def build(count: int) -> DataFrame:
            return self._blocks.drop("doc_ids").mapInArrow(
                partial(_build_count_requests, order, count), REQUEST_SCHEMA
            )

        return checkpoint_and_clean_shuffle(
            lookup_totals(build, shards, fan_out).withColumn("order", F.lit(order))
        )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Checkpoint the blocks and assign nearly consecutive ids for round-robin partitioning.

    Blocks are few and large, so hash partitioning would cause skew, giving some tasks several and others none.
    """
    id_cols = {
        "task": F.spark_partition_id(),
        "in_task": F.monotonically_increasing_id() % 2**33,
    }
    indexed, (max_task,) = checkpoint_with_metrics(
        blocks.withColumns(id_cols), F.zeroifnull(F.max("task"))
    )
    return indexed.withColumn(
        "block", (F.col("in_task") * (max_task + 1) + F.col("task")).cast("int")
    ).drop(*id_cols)


def _group_into_blocks(
    block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer whole documents by role, flushing a block at ``block_tokens`` tokens or at the end of the input."""
    buffers = defaultdict(list)
    buffer_sizes = defaultdict(int)
    for batch in split_batches(batches):
        for role, document_id, text in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            tokens = word_hashes([*text.lower().split(), _END_TOKEN])
            buffers[role].append((document_id, tokens))
            buffer_sizes[role] += len(tokens)
            if buffer_sizes[role] >= block_tokens:
                buffer_sizes[role] = 0
                yield _build_block(role, *zip(*buffers.pop(role)))
    yield from (
        _build_block(role, *zip(*documents)) for role, documents in buffers.items()
    )


def _build_block(
    role: int, doc_ids: tuple[int | None, ...], tokens: tuple[np.ndarray, ...]
) -> pa.RecordBatch:
    vocabulary, codes = np.unique(np.concatenate(tokens), return_inverse=True)
    return pa.record_batch(
        {
            "role": [role],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "n_tokens": [len(codes)],
            "lengths": [compress_ints(np.array(list(map(len, tokens))))],
            "vocabulary": [packed_ascending(vocabulary)],
            "codes": [compress_ints(codes)],
        }
    )


def _ngram_hashes(block: dict) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for orders 1, 2 and so on."""
    lengths = unpacked(block["lengths"])
    ngrams = tokens = unpacked_ascending(block["vocabulary"])[unpacked(block["codes"])]
    while True:
        yield ngrams
        contexts = _lag_within_document(ngrams, lengths, _START_HASH) * _HASH_MULTIPLIER
        ngrams = (contexts ^ (contexts >> 32)) + tokens


def _lag_within_document(
    values: np.ndarray, lengths: np.ndarray, fill_value: int
) -> np.ndarray:
    """Lag values by one token within each document, using ``fill_value`` for the first token."""
    shifted = np.roll(values, 1)
    shifted[np.cumsum(lengths) - lengths] = fill_value
    return shifted


def _build_count_requests(
    order: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield requests with each block's local n-gram counts. The second count excludes deleted documents."""
    for block in (
        block for batch in split_batches(batches) for block in batch.to_pylist()
    ):
        ngrams, counts = np.unique(
            next(islice(_ngram_hashes(block), order - 1, None)), return_counts=True
        )
        counts = np.outer(
            [block["role"] != SCORED_ONLY, block["role"] == COUNTED], counts
        )
        yield from build_requests(
            block["block"], block["role"] == DELETED, ngrams, counts, shards
        ).to_batches()


def _map_block_counts(
    blocks: DataFrame,
    responses: DataFrame,
    totals: CorpusTotals,
    func: Callable[[BlockCounts], pa.Table],
    schema: str,
) -> DataFrame:
    def process_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        return func(_build_block_counts(block.to_pylist()[0], block_responses, totals))

    inputs = (blocks, responses.withColumn("block", F.col("asker").cast("int")))
    blocks, responses = (
        df.repartitionById(_get_shuffle_partitions(df), "block").groupBy("block")
        for df in inputs
    )
    return blocks.cogroup(responses).applyInArrow(process_block, schema)


def _build_block_counts(
    block: dict, responses: pa.Table, totals: CorpusTotals
) -> BlockCounts:
    orders = responses["order"].to_numpy()
    counts = [
        unpack_totals(responses.filter(orders == order))[
            np.unique(ngrams, return_inverse=True)[1]
        ]
        for order, ngrams in zip(np.unique(orders), _ngram_hashes(block))
    ]
    lengths = unpacked(block["lengths"])
    contexts = [np.broadcast_to(totals.tokens, len(counts[0]))]
    contexts += [
        _lag_within_document(lower_order, lengths, totals.documents)
        for lower_order in counts[:-1]
    ]
    return BlockCounts(
        block["role"], pa.array(block["doc_ids"], pa.int64()), lengths, counts, contexts
    )
