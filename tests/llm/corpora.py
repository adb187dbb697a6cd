"""Helpers for building small synthetic corpora, including edge-case rows."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that operators use internally, plus some that need special handling in any query.
CONFLICTING_COLUMN_NAMES = (
    *"key row size score count entry origin end base words sections parts features trusted".split(),
    *"fingerprint component digest locator claim content part location _range _parts _metadata".split(),
    "a.b",
)


def table(rows: list[tuple], schema: str = DOCUMENT_SCHEMA) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame with an extra column for each name in ``CONFLICTING_COLUMN_NAMES``."""
    conflicting_columns = (F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return (
        spark.createDataFrame(table(rows, schema))
        .repartition(3)
        .select("*", *conflicting_columns)
    )


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match.group().lower(), text or "")


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r"),
        (9004, "One"),
        (9005, "one word  ÉCLAIR İstanbul K 漢字 🙂\x00 \x1c"),
        (-9006, random_text(9006, 30_000)),
        (None, random_text(9007, 40)),
        (None, None),
        (9008, random_text(9008, 40)),
        (9008, random_text(9008, 40)),
        (9009, random_text(9009, 40)),
        (9009, random_text(9010, 45)),
        (2**63 - 1, "x" * 50_000),
    ]
