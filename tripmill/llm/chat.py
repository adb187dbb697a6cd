"""Encode conversations as token ids with a loss mask, and decode them for auditing.

A turn is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Each marker is a special token, so no
token crosses a text boundary. In roles and texts, backslashes are doubled and ``<|`` is escaped with a
backslash between its two characters. This prevents turn injection and keeps the original recoverable.
"""

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tripmill.llm.batches import concat_ranges, split_batches, map_columns
from tripmill.llm.corpus import valid_text
from tripmill.llm.ordering import with_running_totals
from tripmill.llm.tokenizing import BYTE_BPE_PATTERN, OffsetTokenizer
from tripmill.operators.hot_keys import HotKeys, splittable_join
from tripmill.sources.scratch import checkpointed

MARKERS = TURN_START, TEXT_START, TURN_END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

_TURN_PATTERN = re.compile(
    "{}(.*?){}(.*?){}".format(*map(re.escape, MARKERS)), re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"\\([\\|])")


class ChatFormat:
    """A chat template with its tokenizer and the roles whose text contributes to the training loss."""

    def __init__(
        self,
        ranks_path: str,
        pattern: str = BYTE_BPE_PATTERN,
        loss_roles: Sequence[str] = ("assistant",),
    ):
        self._tokenizer = partial(
            OffsetTokenizer.in_tasks, path=ranks_path, pattern=pattern, markers=MARKERS
        )
        self._loss_roles = list(loss_roles)

    def format(self, turns: DataFrame, turns_per_part: int = 2000) -> DataFrame:
        """Return the ``formatted`` text, ``token_ids`` and aligned ``loss_mask`` for each ``conv_id``.

        ``turns`` has columns ``conv_id``, ``turn``, ``role`` and ``text``. Each conversation is tokenized in
        one pass, and the mask is built by mapping the target text spans onto token offsets. A conversation
        with more than ``turns_per_part`` turns is not collected in a single task. It is split into rows with
        a zero-based ``part``, whose ids concatenate to exactly those of the full conversation. For all other
        conversations ``part`` is null.

        Null roles and texts become empty strings, and text is never truncated. Null turn numbers sort last,
        ties are broken by role and text, and duplicate rows are kept as repeated turns. Rows with a null
        ``conv_id`` form one conversation. Empty input returns no rows, and extra columns are ignored.
        """
        role, text = (valid_text(name).alias(name) for name in ("role", "text"))
        turn = F.struct(
            F.col("turn").isNull().alias("unnumbered"),
            F.col("turn").cast("long"),
            role,
            text,
        )
        key = F.struct(F.col("conv_id").cast("long").alias("conv_id"))
        keyed_df = turns.select(key.alias("key"), turn.alias("turn"))
        parts_df = HotKeys(keyed_df, "key", turns_per_part).apply(
            keyed_df,
            whole=lambda regular_df: regular_df.withColumn(
                "part", F.lit(None).cast("long")
            ),
            in_parts=lambda hot_df: _with_part_numbers(hot_df, turns_per_part),
        )
        grouped_df = parts_df.groupBy("key.conv_id", "part").agg(
            F.sort_array(F.collect_list("turn")).alias("turns")
        )
        rendered_df = grouped_df.withColumn(
            "turns", F.transform("turns", self._rendered)
        ).select(
            "conv_id",
            "part",
            F.col("turns.rendered").alias("turns"),
            F.col("turns.learned_length").alias("learned_lengths"),
        )
        output_schema = (
            "formatted string, token_ids array<int>, loss_mask array<boolean>"
        )
        encode = partial(_encode, self._tokenizer(turns.sparkSession))
        return map_columns(
            rendered_df, encode, ["turns", "learned_lengths"], output_schema
        )

    def audit(self, formatted_df: DataFrame) -> DataFrame:
        """Summarize each conversation as a model would see it, decoding only the token ids and loss mask.

        Returns ``n_turns``, ``turns_sha256`` (over every role and text, each followed by a newline),
        ``loss_chars`` and ``loss_sha256`` (of the unescaped text selected by the mask), and ``formatted_chars``.
        """
        input_cols = ["token_ids", "loss_mask"]
        output_schema = (
            "n_turns long, transcript string, learned string, formatted_chars long"
        )
        decode = partial(_decode, self._tokenizer(formatted_df.sparkSession))
        decoded_df = map_columns(
            formatted_df.select("conv_id", "part", *input_cols),
            decode,
            input_cols,
            output_schema,
        )
        digests_df = checkpointed(
            decoded_df.select(
                "conv_id",
                "n_turns",
                F.sha2("transcript", 256).alias("turns_sha256"),
                F.length("learned").cast("long").alias("loss_chars"),
                F.sha2("learned", 256).alias("loss_sha256"),
                "formatted_chars",
                F.when(
                    F.col("part").isNotNull(), F.struct("part", "transcript", "learned")
                ).alias("piece"),
            )
        )
        unsplit_df = digests_df.where("piece IS NULL").drop("piece")
        parts_df = (
            digests_df.where("piece IS NOT NULL")
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", "piece.part")
        )
        return unsplit_df.union(
            parts_df.mapInArrow(
                partial(_digest_parts, to_arrow_schema(unsplit_df.schema)),
                unsplit_df.schema,
            )
        )

    def _rendered(self, turn: Column) -> Column:
        text = _escape(turn["text"])
        rendered = F.concat(
            F.lit(TURN_START),
            _escape(turn["role"]),
            F.lit(TEXT_START),
            text,
            F.lit(TURN_END),
        )
        target_length = F.when(
            turn["role"].isin(self._loss_roles), F.length(text)
        ).otherwise(0)
        return F.struct(
            rendered.alias("rendered"), target_length.alias("learned_length")
        )


def _with_part_numbers(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Split long conversations into parts by numbering turns across tasks. Duplicates are ordered arbitrarily."""
    with_ids_df = checkpointed(
        turns.select("key", "turn", F.monotonically_increasing_id().alias("row"))
    )
    numbered_df = with_running_totals(
        with_ids_df, ["key", "turn", "row"], number=F.lit(1)
    )
    offsets_df = numbered_df.groupBy("key").agg(F.min("number").alias("first"))
    part = F.floor((F.col("number") - F.col("first")) / turns_per_part)
    return splittable_join(numbered_df, offsets_df, ["key"]).select(
        "key", "turn", part.alias("part")
    )


def _escape(text: Column) -> Column:
    return F.replace(
        F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|")
    )


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def _encode(
    tokenizer: Callable[[], OffsetTokenizer],
    turns: list[str],
    learned_lengths: np.ndarray,
) -> tuple:
    formatted = "".join(turns)
    ids, token_starts, token_ends = tokenizer().encode(formatted)
    text_ends = np.cumsum(list(map(len, turns))) - len(TURN_END)
    mask_starts = np.searchsorted(token_ends, text_ends - learned_lengths, "right")
    mask_ends = np.searchsorted(token_starts, text_ends, "left")
    mask = np.zeros(len(ids), bool)
    mask[concat_ranges(mask_starts, mask_ends - mask_starts)] = True
    return formatted, ids.astype(np.int32), mask


def _decode(
    tokenizer: Callable[[], OffsetTokenizer],
    token_ids: np.ndarray,
    loss_mask: np.ndarray,
) -> tuple:
    formatted = tokenizer().decode(token_ids.tolist())
    turns = _TURN_PATTERN.findall(formatted)
    transcript = "".join(
        f"{unescape(role)}\n{unescape(text)}\n" for role, text in turns
    )
    target_text = unescape(tokenizer().decode(token_ids[loss_mask].tolist()))
    return len(turns), transcript, target_text, len(formatted)


def _digest_parts(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum counts and hash each conversation one part at a time, since SHA-256 can stream but not run in parallel."""
    rows = (row for batch in split_batches(batches) for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        transcript_hash = hashlib.sha256()
        target_hash = hashlib.sha256()
        for part in parts:
            totals = {name: total + part[name] for name, total in totals.items()}
            transcript_hash.update(part["piece"]["transcript"].encode())
            target_hash.update(part["piece"]["learned"].encode())
        digests = {
            "turns_sha256": transcript_hash.hexdigest(),
            "loss_sha256": target_hash.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id} | totals | digests], schema
        )
