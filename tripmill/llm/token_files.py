"""Token ids in bit-packed files with random access.

========================= ==========================================================================
``shard-<number>.bin``    byte-aligned blocks of bit-packed ids; a document never spans blocks
``index/``                Parquet, one row per document: ``doc_id``, ``shard``, ``block_offset`` in bytes,
                          the token offsets ``in_block`` and ``in_shard``, and ``n_tokens``
``manifest.json``         ``bits`` per id, ``end_id``, and the token count of each shard; written last
========================= ==========================================================================

Tasks access shards through PyArrow, so the directory must be on storage shared by all executors.
"""

import json
import os
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, chain, groupby
from operator import itemgetter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.batches import cache_per_worker, split_batches
from tripmill.llm.bit_packing import pack, packed_size, unpack
from tripmill.llm.corpus import doc_id, valid_text
from tripmill.llm.tokenizing import TextEncoder, WordEncoder
from tripmill.sources.files import Files

_MANIFEST_FILE = "manifest.json"
_INDEX_SCHEMA = "doc_id long, shard long, block_offset long, in_block long, in_shard long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    order: Column | None = None,
) -> "TokenFiles":
    """Encode each text, append ``end_id``, and write the documents in ascending ``order`` (default ``doc_id``).

    Ids use the minimum bit width that fits the vocabulary. ``by_word`` produces the same ids faster, but
    requires a tokenizer that discards whitespace. Shards are renamed into place only once complete, so task
    failures and retries are safe. ``folder`` must not already contain token files.

    Null text is written as just ``end_id``, and long texts are not truncated. Null ids sort last, ties are
    broken by text hash, and duplicate rows are kept. Empty input produces a manifest with no shards, and
    extra columns are ignored.
    """
    spark = docs.sparkSession
    fs = Files(docs.sparkSession, folder)
    if fs.exists(_MANIFEST_FILE):
        raise FileExistsError(fs.path(_MANIFEST_FILE))
    encoder_cls = WordEncoder if by_word else TextEncoder
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    bits = max(encoder_cls(tokenizer_json).highest_id(), end_id, 1).bit_length()
    sort_key = (doc_id() if order is None else order).alias("place")
    texts = docs.select(doc_id(), valid_text().cast("binary").alias("text"), sort_key)
    texts = texts.orderBy(F.col("place").asc_nulls_last(), F.xxhash64("text")).drop(
        "place"
    )
    write_partition = partial(
        _write_shard,
        fs.root,
        cache_per_worker(spark, encoder_cls, tokenizer_json),
        end_id,
        bits,
    )
    texts.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(fs.path("index"))
    # Safe to collect: one row per shuffle partition.
    shard_totals = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(fs.path("index"))
        .groupBy("shard")
        .sum("n_tokens")
        .collect()
    )
    shard_sizes = [
        {"shard": shard, "n_tokens": n_tokens}
        for shard, n_tokens in sorted(shard_totals)
    ]
    fs.publish_text(
        json.dumps({"bits": bits, "end_id": end_id, "shards": shard_sizes}),
        _MANIFEST_FILE,
    )
    return TokenFiles(spark, folder)


class TokenFiles:
    """Reader for a fully written directory of token files."""

    def __init__(self, spark: SparkSession, folder: str):
        fs = Files(spark, folder)
        manifest = json.loads(fs.read_text(_MANIFEST_FILE))
        self.folder = fs.root
        self.bits = manifest["bits"]
        self.index = spark.read.schema(_INDEX_SCHEMA).parquet(fs.path("index"))
        starts = accumulate(
            (shard["n_tokens"] for shard in manifest["shards"]), initial=0
        )
        self._shard_starts = {
            shard["shard"]: start for shard, start in zip(manifest["shards"], starts)
        }

    def read(self, entries: DataFrame | None = None) -> DataFrame:
        """Read all documents, or those in the given rows of ``index``, fetching only the byte ranges needed.

        Returns ``doc_id``, the global token offset ``start``, ``n_tokens``, and ``ids`` as little-endian uint32.
        """
        entries = (self.index if entries is None else entries).select(
            self.index.columns
        )
        # Index entries are tiny relative to the data they point to, so base the partition count on the shard count.
        partitioned_df = entries.repartition(
            max(len(self._shard_starts), 1), "shard", "block_offset"
        )
        read_partition = partial(
            _read_documents, self.folder, self.bits, self._shard_starts
        )
        sorted_df = partitioned_df.sortWithinPartitions("shard", "in_shard")
        return sorted_df.mapInArrow(
            read_partition, "doc_id long, start long, n_tokens long, ids binary"
        )


def read_ids(
    folder: str, bits: int, shard: int, block_offset: int, start: int, count: int
) -> np.ndarray:
    """Fetch a range of a block's ids in a single read. Needs no Spark session, so data loaders can call it."""
    group_index, n_skipped = divmod(start, 8)
    fs, path = _resolve_shard_path(folder, shard)
    with fs.open_input_file(path) as file:
        packed = file.read_at(
            packed_size(n_skipped + count, bits), block_offset + group_index * bits
        )
    return unpack(packed, bits, n_skipped + count)[n_skipped:]


def _resolve_shard_path(folder: str, shard: int) -> tuple[FileSystem, str]:
    fs, path = FileSystem.from_uri(
        folder if urlparse(folder).scheme else os.path.abspath(folder)
    )
    return fs, f"{path}/shard-{shard:06d}.bin"


def _write_shard(
    folder: str,
    encoder: Callable[[], TextEncoder],
    end_id: int,
    bits: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition as a shard, with one block per batch slice, and yield its index entries."""
    blocks = split_batches(batches)
    if (first_block := next(blocks, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    end_bytes = end_id.to_bytes(4, "little")
    tokens_written = 0
    fs, path = _resolve_shard_path(folder, shard)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as file:
        for block in chain([first_block], blocks):
            encoded = encoder().encode(block["text"].to_pylist())
            lengths = np.array(list(map(len, encoded))) // 4 + 1
            offsets_in_block = np.cumsum(lengths) - lengths
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "shard": np.full(len(lengths), shard),
                    "block_offset": np.full(len(lengths), file.tell()),
                    "in_block": offsets_in_block,
                    "in_shard": tokens_written + offsets_in_block,
                    "n_tokens": lengths,
                }
            )
            file.write(
                pack(np.frombuffer(end_bytes.join([*encoded, b""]), "<u4"), bits)
            )
            tokens_written += lengths.sum()
    fs.move(temp_path, path)


def _read_documents(
    folder: str,
    bits: int,
    shard_starts: dict[int, int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for (shard, block_offset), block_entries in groupby(
        entries, itemgetter("shard", "block_offset")
    ):
        fields = map(
            itemgetter("doc_id", "in_block", "in_shard", "n_tokens"), block_entries
        )
        doc_ids, starts, offsets_in_shard, lengths = zip(*fields)
        ids = read_ids(
            folder,
            bits,
            shard,
            block_offset,
            starts[0],
            starts[-1] + lengths[-1] - starts[0],
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "start": np.array(offsets_in_shard) + shard_starts[shard],
                "n_tokens": lengths,
                "ids": [
                    ids[start - starts[0] :][:length].tobytes()
                    for start, length in zip(starts, lengths)
                ],
            }
        )
