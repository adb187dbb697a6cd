"""Shared helpers for corpus operators: tokenization, document keys, and joining results back to documents.

Operators work on narrow rows that carry a document's key instead of its text. They select only the
columns they need and wrap full rows in a struct, so input column names cannot collide with their
internal ones.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.operators.broadcasts import broadcast_if_small
from tripmill.operators.hot_keys import HotKeys
from tripmill.session import changed_settings
from tripmill.sources.scratch import checkpointed, checkpoint_with_metrics

# ASCII whitespace, matching the default delimiters of ``bytes.split``.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Per-document decisions grow with the corpus. Above this size, use a shuffle join instead of a broadcast.
BROADCAST_THRESHOLD_BYTES = 32 * 2**20

# Estimated size of a hash table entry holding a key and a few numeric columns.
_DECISION_ROW_BYTES = 160


def table_path(directory: str, name: str) -> str:
    return f"{directory}/{name}.parquet"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(directory, name))


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_text(column: str = "text") -> Column:
    """Sanitize text for a tokenizer, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, which tasks can split and hash without decoding."""
    return text_or_empty().cast("binary").alias("text")


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def document_key(*extra_cols: Column) -> Column:
    """Build a key from the id and a 128-bit text hash, which distinguishes rows with null or duplicate ids."""
    high, low = (
        F.xxhash64(F.lit(seed), text_or_empty(), *extra_cols) for seed in (1, 2)
    )
    return F.struct(doc_id(), high.alias("high"), low.alias("low")).alias("key")


def min_document_key() -> Column:
    """Aggregate to the ``key`` with the smallest id. Null ids sort last, and the hash breaks ties."""
    return F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` is ``fold``. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def with_join_hint(df: DataFrame, variable_bytes: Column | None = None) -> DataFrame:
    """Checkpoint a narrow DataFrame and hint a broadcast if its estimated size is small; otherwise it is shuffled."""
    row_bytes = F.lit(_DECISION_ROW_BYTES) + (
        0 if variable_bytes is None else F.zeroifnull(variable_bytes)
    )
    materialized, (total_bytes,) = checkpoint_with_metrics(df, F.sum(row_bytes))
    return broadcast_if_small(materialized, total_bytes or 0, BROADCAST_THRESHOLD_BYTES)


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint the result of a corpus pass and delete its shuffle files to free disk for the next pass."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with changed_settings(df.sparkSession, cleanup_conf):
        # The setting only applies to DataFrames created while it is active.
        return checkpointed(df.select("*"))


def to_keyed_rows(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return each document's ``key`` alongside a ``row`` struct of all its columns."""
    return docs.select(document_key(*extra_cols), F.struct("*").alias("row"))


def deduplicate_by_key(keyed_rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep one row per key. ``keys`` has one narrow row per input row, so only duplicate texts are shuffled."""
    other_columns = F.col("row").dropFields("text").cast("string")
    return HotKeys(keys, "key", rows_per_part=1).apply(
        keyed_rows,
        whole=lambda unique_rows: unique_rows,
        in_parts=lambda duplicates: duplicates.groupBy("key").agg(
            F.min_by("row", other_columns).alias("row")
        ),
    )


def exclude_keys(keyed_rows: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join keyed rows against ``excluded`` on ``key`` and return their original columns."""
    return keyed_rows.join(
        with_join_hint(excluded.select("key").distinct()), "key", "left_anti"
    ).select("row.*")
