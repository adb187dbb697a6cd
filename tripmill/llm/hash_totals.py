"""Aggregate counts by hash across blocks and return the global totals for each block's hashes.

One row per hash would shuffle many times the corpus size. Instead, a block sends one packed request to each
shard of the hash range, and the shard responds with the totals in request order. Even the most frequent hash
costs only one value per block, and no count table is broadcast or collected.

With very many shards, each request would shrink to a single value. Blocks then send requests to fewer, wider
shards, where relays merge the requests of several blocks and forward them to narrower shards.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.compressing import (
    compress_ints,
    packed_ascending,
    unpacked,
    unpacked_ascending,
)
from tripmill.sources.scratch import checkpointed

# Each hash has two counts. Totals for the second are returned only when the request sets ``both``.
REQUEST_SCHEMA = "shard long, asker long, both boolean, hashes binary, counts binary"
_RESPONSE_SCHEMA = "shard long, asker long, totals binary, second_totals binary, distinct long, second_distinct long"

# Builds the requests for a given number of shards.
RequestBuilder = Callable[[int], DataFrame]


def build_requests(
    requester_id: int,
    both: bool,
    hashes: np.ndarray,
    counts: np.ndarray,
    num_shards: int,
) -> pa.Table:
    """Split sorted distinct hashes and their two rows of counts into one request per non-empty shard."""
    shard_ids, offsets = np.unique(
        (hashes >> 32) * np.uint64(num_shards) >> 32, return_index=True
    )
    return pa.table(
        {
            "shard": shard_ids.astype(np.int64),
            "asker": np.full(len(shard_ids), requester_id),
            "both": np.full(len(shard_ids), both),
            "hashes": list(map(packed_ascending, np.split(hashes, offsets[1:]))),
            "counts": [
                compress_ints(shard_counts.ravel())
                for shard_counts in np.hsplit(counts, offsets[1:])
            ],
        }
    )


def lookup_totals(builder: RequestBuilder, num_shards: int, fan_out: int) -> DataFrame:
    """Return one response per request, limiting each requester to about ``fan_out`` shards.

    Summed over all responses, ``distinct`` and ``second_distinct`` each give the number of hashes with a nonzero count.
    """
    depth = max(math.ceil(math.log(num_shards, fan_out)), 1)
    return _lookup_via_relays(
        builder,
        *(math.ceil(num_shards ** (level / depth)) for level in range(1, depth + 1))
    )


def unpack_totals(answers: pa.Table, column: str = "totals") -> np.ndarray:
    """Decode one requester's totals. Shards are range partitions, so the result aligns with its sorted hashes."""
    return np.concatenate(
        list(map(unpacked, answers.sort_by("shard")[column].to_pylist()))
    )


def _lookup_via_relays(
    builder: RequestBuilder, num_shards: int, *next_shard_counts: int
) -> DataFrame:
    if not next_shard_counts:
        return (
            builder(num_shards)
            .groupBy("shard")
            .applyInArrow(_answer_requests, _RESPONSE_SCHEMA)
        )
    relays_per_shard = math.ceil(next_shard_counts[-1] / num_shards)
    relay_id = F.col("shard") * relays_per_shard + F.pmod(
        F.xxhash64("asker"), F.lit(relays_per_shard)
    )
    relays = checkpointed(builder(num_shards).withColumn("relay", relay_id)).groupBy(
        "relay"
    )

    def build_relay_requests(shard_count: int) -> DataFrame:
        return relays.applyInArrow(
            lambda asked: _forward_requests(asked, shard_count), REQUEST_SCHEMA
        )

    responses = checkpointed(
        _lookup_via_relays(build_relay_requests, *next_shard_counts)
    )
    return relays.cogroup(responses.groupBy("asker")).applyInArrow(
        _relay_responses, _RESPONSE_SCHEMA
    )


def _merge_requests(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct hashes across requests, their summed counts, and each request's indices into them."""
    request_hashes = list(map(unpacked_ascending, asked["hashes"].to_pylist()))
    counts = np.hstack(
        [unpacked(payload).reshape(2, -1) for payload in asked["counts"].to_pylist()]
    )
    hashes, indices = np.unique(np.concatenate(request_hashes), return_inverse=True)
    sums = np.array([np.bincount(indices, row) for row in counts], np.int64)
    return (
        hashes,
        sums,
        np.split(indices, np.cumsum(list(map(len, request_hashes)))[:-1]),
    )


def _answer_requests(asked: pa.Table) -> pa.Table:
    _, totals, indices = _merge_requests(asked)
    return _build_responses(asked, totals, indices, np.count_nonzero(totals, axis=1))


def _forward_requests(asked: pa.Table, num_shards: int) -> pa.Table:
    hashes, sums, _ = _merge_requests(asked)
    return build_requests(asked["relay"][0].as_py(), True, hashes, sums, num_shards)


def _relay_responses(asked: pa.Table, answers: pa.Table) -> pa.Table:
    totals = np.array([unpack_totals(answers), unpack_totals(answers, "second_totals")])
    distinct = np.sum([answers["distinct"], answers["second_distinct"]], axis=1)
    return _build_responses(asked, totals, _merge_requests(asked)[2], distinct)


def _build_responses(
    asked: pa.Table, totals: np.ndarray, indices: list[np.ndarray], distinct: np.ndarray
) -> pa.Table:
    is_first = np.arange(asked.num_rows) == 0
    both_flags = asked["both"].to_pylist()
    return pa.table(
        {
            "shard": asked["shard"],
            "asker": asked["asker"],
            "totals": [compress_ints(totals[0, idx]) for idx in indices],
            "second_totals": [
                compress_ints(totals[1, idx]) if both else b""
                for idx, both in zip(indices, both_flags)
            ],
            "distinct": is_first * distinct[0],
            "second_distinct": is_first * distinct[1],
        }
    )
