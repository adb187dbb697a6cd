"""Benchmark contamination detection with a prefix-filtered set similarity join, using only DataFrame functions."""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.functions.evaluation import evaluate_once
from tripmill.llm.corpus import document_key, to_keyed_rows, exclude_keys, text_or_empty
from tripmill.llm.ordering import with_running_totals
from tripmill.operators.hot_keys import splittable_join
from tripmill.sources.scratch import checkpointed, checkpoint_with_metrics

# Words consist of digits, letters and non-ASCII characters, so punctuation and formatting cannot hide a match.
# Java's regex engine matches an explicit character list three times as fast as the equivalent ranges.
_WORD_SEPARATOR_PATTERN = (
    "["
    + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

_INDEX_ROW_BYTES = 128


class ContaminationDetector:
    """Finds occurrences of sliding windows over benchmark items in documents.

    A window is ``window_words`` consecutive words of an item, or the whole item if shorter, with A-Z lowercased.
    It is treated as a set of positional shingles and matches a document span of equal length that contains at
    least ``min_containment`` of them. A span allowed to miss k shingles must contain one of the k + 1 rarest, so
    only those are joined (prefix filtering). Frequencies are counted over all documents, so common phrases
    do not generate candidates. Candidates are filtered by length and position, then verified word by word.

    Windows are broadcast in blocks of ``block_bytes``, and each block requires two scans of the documents.
    The search does not shuffle document text.

    ``benchmark`` has ``item_id`` and ``text`` columns. Null text is treated as empty on both sides, and long text
    is not truncated. Items that share an id count as one; items with a null id produce matches but are not
    listed. Each row is evaluated on its own text, including duplicates and rows with a null id. An empty
    benchmark yields no matches, and an empty corpus yields no rows. Additional columns are preserved.
    """

    def __init__(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        window_words: int = 10,
        shingle_words: int = 2,
        min_containment: float = 1.0,
        block_bytes: int = 128 * 2**20,
    ):
        if min(window_words, shingle_words) < 1 or not 0 < min_containment <= 1:
            raise ValueError(
                "windows and shingles need a word, and containment lies above 0 and up to 1"
            )
        self._docs = docs
        self._windows = _item_windows(benchmark, window_words)
        passages = _distinct_passages(self._windows, shingle_words, min_containment)
        passages, (total_bytes, widths) = checkpoint_with_metrics(
            passages, F.sum("bytes"), F.collect_set("width")
        )
        doc_shingles = _document_shingles(docs, widths or [shingle_words])
        block_matches = (
            checkpointed(
                _find_occurrences(
                    doc_shingles, _prefix_shingles(block, doc_shingles, shingle_words)
                )
            )
            for block in _blocks(passages, total_bytes or 0, block_bytes)
        )
        self._found = reduce(DataFrame.union, block_matches)

    def spans(self) -> DataFrame:
        """Return each match: ``doc_id``, word offsets [``start``, ``end``), ``passage`` and ``item_id``."""
        item_matches = splittable_join(self._found, self._windows, ["passage"])
        return item_matches.select("key.doc_id", "start", "end", "passage", "item_id")

    def report(self) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``n_hit`` (matched words) and sorted ``item_ids`` for each row."""
        preceding = (
            Window.partitionBy("key")
            .orderBy("start", "end")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        newly_covered = F.greatest(
            F.col("end") - F.greatest("start", F.max("end").over(preceding)), F.lit(0)
        )
        hit_counts = (
            self._found.withColumn("fresh", newly_covered)
            .groupBy("key")
            .agg(F.sum("fresh").alias("n_hit"))
        )
        matched_items = (
            splittable_join(
                self._found.select("key", "passage").distinct(),
                self._windows,
                ["passage"],
            )
            .groupBy("key")
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        )
        n_words = F.size(_split(text_or_empty())).cast("long").alias("n_words")
        word_counts = self._docs.select(document_key(), n_words)
        return splittable_join(
            word_counts, hit_counts.join(matched_items, "key"), ["key"], "left"
        ).select(
            "key.doc_id",
            "n_words",
            F.zeroifnull("n_hit").alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )

    def clean_documents(self) -> DataFrame:
        """Return the uncontaminated rows with all their columns."""
        return exclude_keys(to_keyed_rows(self._docs), self._found)


def _split(text: Column) -> Column:
    return F.array_remove(F.split(text, _WORD_SEPARATOR_PATTERN), "")


def _lowercase_words() -> Column:
    """Split the text into words, lowercasing only A-Z. ``lower`` is the fast path for pure ASCII text."""
    text = text_or_empty()
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return _split(
        F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
            translated
        )
    )


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct (``item_id``, ``passage``) pairs, where a passage is a window's words joined by spaces."""
    items = benchmark.select("item_id", evaluate_once(words=_lowercase_words())).filter(
        F.size("words") > 0
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    passages = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, window_words), " ")
    )
    return items.select("item_id", F.explode(passages).alias("passage")).distinct()


def _distinct_passages(
    windows: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    """Deduplicate passages and add length, shingle ``width``, allowed mismatches (``spare``) and broadcast size."""
    length = F.size(F.split("passage", " "))
    width = F.least(length, F.lit(shingle_words))
    n_shingles = length - width + 1
    slack = n_shingles - F.ceil(
        n_shingles * F.lit(min_containment).cast("decimal(10,9)")
    ).cast("int")
    size = F.greatest(slack + 1, F.ceil(n_shingles / 2)) * _INDEX_ROW_BYTES + (
        slack + 1
    ) * F.octet_length("passage")
    derived_cols = {"length": length, "width": width, "spare": slack, "bytes": size}
    return windows.select("passage").distinct().withColumns(derived_cols)


def _blocks(passages: DataFrame, total_bytes: int, block_bytes: int) -> list[DataFrame]:
    if total_bytes <= block_bytes:
        return [passages]
    cumulative = checkpointed(
        with_running_totals(passages, ["passage"], filled=F.col("bytes"))
    )
    block_id = F.ceil(F.col("filled") / block_bytes)
    return [
        cumulative.filter(block_id == i + 1)
        for i in range(math.ceil(total_bytes / block_bytes))
    ]


def _shingle_hash(position_col: str, width: int) -> Column:
    return F.xxhash64(
        F.lit(width), *(F.get("words", F.col(position_col) + i) for i in range(width))
    )


def _document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Explode documents into one ``shingle`` per width and ``position``. Rows share their document's ``words``."""
    tokenized = docs.select(evaluate_once(key=document_key(), words=_lowercase_words()))
    positions = tokenized.select(
        "key", "words", F.posexplode("words").alias("position", "word")
    )
    shingles = [_shingle_hash("position", width) for width in widths]
    shingle = shingles[0] if len(shingles) == 1 else F.explode(F.array(*shingles))
    return positions.select("key", "words", "position", shingle.alias("shingle"))


def _prefix_shingles(
    passages: DataFrame, doc_shingles: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the ``spare`` + 1 rarest shingles of each passage, each with its ``offset``."""
    offsets = F.explode(F.sequence(F.lit(0), F.col("length") - F.col("width")))
    hashes_by_width = F.array(
        *(_shingle_hash("offset", width) for width in range(1, shingle_words + 1))
    )
    shingles = (
        passages.withColumn("words", F.split("passage", " "))
        .withColumn("offset", offsets)
        .withColumn("shingle", F.element_at(hashes_by_width, F.col("width")))
        .select("shingle", "offset", "passage", "length", "width", "spare")
    )
    benchmark_shingles = F.broadcast(shingles.select("shingle").distinct())
    frequencies = (
        doc_shingles.join(benchmark_shingles, "shingle", "left_semi")
        .groupBy("shingle")
        .count()
    )
    by_frequency = Window.partitionBy("passage").orderBy(
        F.col("count").asc_nulls_first(), "shingle", "offset"
    )
    ranked = shingles.join(frequencies, "shingle", "left").withColumn(
        "rarer", F.row_number().over(by_frequency) - 1
    )
    return checkpointed(
        ranked.filter(F.col("rarer") <= F.col("spare")).drop("count", "rarer")
    )


def _find_occurrences(doc_shingles: DataFrame, prefixes: DataFrame) -> DataFrame:
    start = F.col("position") - F.col("offset")
    in_bounds = (start >= 0) & (start + F.col("length") <= F.size("words"))
    # Slice the span right after the join, before any step that would copy the document's full word array.
    span_cols = evaluate_once(
        start=start,
        stretch=F.slice("words", start + 1, F.col("length")),
        wanted=F.split("passage", " "),
    )
    candidates = doc_shingles.join(F.broadcast(prefixes), "shingle").filter(in_bounds)
    candidates = candidates.select(
        "key", "passage", "length", "width", "spare", span_cols
    )
    positions = F.sequence(F.lit(1), F.col("length") - F.col("width") + 1)
    mismatches = F.filter(
        positions,
        lambda pos: F.slice("stretch", pos, "width") != F.slice("wanted", pos, "width"),
    )
    matches = candidates.filter(F.size(mismatches) <= F.col("spare"))
    return matches.select(
        "key", "start", (F.col("start") + F.col("length")).alias("end"), "passage"
    ).distinct()
