"""Mix data sources to target weights using weighted fair queueing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.corpus import (
    document_key,
    with_join_hint,
    to_keyed_rows,
    deduplicate_by_key,
    word_count,
)
from tripmill.llm.ordering import with_running_totals
from tripmill.sources.scratch import checkpoint_with_metrics


class SourceMix:
    """Interleaves whole documents so that every span of the output has the target source proportions.

    Each source is a queue of its documents, reshuffled for each epoch. A document's virtual finish
    time is the cumulative size of its queue, including itself, divided by the source's target. The
    queues are merged by finish time and truncated at the budget, so each source is within about one
    document of its target. Each queue is distributed over as many tasks as its size requires.

    ``weights`` has ``source`` and ``weight`` columns. The budget is ``budget_share`` times the total document
    size, measured in words unless a ``size`` expression is given. No source is used for more than
    ``max_epochs`` epochs; any shortfall is redistributed to the other sources by weight.

    Null is a valid source. Duplicate weights for a source are summed, and sources without a positive
    weight are not sampled. Zero-size documents, such as null or empty text, are never selected, and long
    ones are never truncated. Each row is a separate document regardless of its id. The order depends only on
    the seed and row content. Empty input yields an empty mix. Additional columns are preserved.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: DataFrame,
        budget_share: float = 1.0,
        max_epochs: int = 1,
        seed: int = 0,
        size: Column | None = None,
    ):
        if budget_share < 0 or max_epochs < 1:
            raise ValueError(
                "a mix needs a budget of zero or more, and at least one epoch"
            )
        size = word_count() if size is None else F.greatest(size.cast("long"), F.lit(0))
        entry_id = F.monotonically_increasing_id().alias("entry")
        doc_sizes = docs.select(
            entry_id,
            document_key(*_source_identity()),
            _source_join_key(),
            size.alias("size"),
        )
        self._docs = docs
        self._sized, (total_size,) = checkpoint_with_metrics(doc_sizes, F.sum("size"))
        self.budget = budget_share * (total_size or 0)
        sources = _with_targets(
            _weighted_sources(self._sized, weights), self.budget, max_epochs
        )
        self._entries = self._sized.join(
            with_join_hint(sources, F.octet_length("origin.source")), "origin"
        )
        self._schedule = _build_fair_queue(self._entries, max_epochs, seed).filter(
            F.col("end") <= self.budget
        )

    def allotments(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, source ``target`` and sampled size (``taken``)."""
        copy_counts = self._schedule.groupBy("entry").agg(F.count("*").alias("copies"))
        allocated = self._entries.join(copy_counts, "entry", "left").fillna(
            {"copies": 0}
        )
        sampled_size = (F.col("size") * F.col("copies")).alias("taken")
        return allocated.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            sampled_size,
            "copies",
            "origin.source",
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with their original columns in mix order, repeated as often as they are sampled."""
        rows = deduplicate_by_key(
            to_keyed_rows(self._docs, *_source_identity()), self._sized
        )
        return (
            rows.join(with_join_hint(self._schedule.select("key", "end")), "key")
            .orderBy("end")
            .select("row.*")
        )


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(_source_join_key()["source"].alias("source")).distinct()
    ranked = with_running_totals(
        sources, [F.col("source").asc_nulls_last()], rank=F.lit(1)
    )
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source", F.get(F.lit(list(map(float, weights))), weight_index).alias("weight")
    )


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _source_identity() -> tuple[Column, Column]:
    return F.col("source").isNull(), F.col("source").cast("string")


def _weighted_sources(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    clamped_weight = F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    return source_sizes.join(source_weights, "origin", "left").withColumn(
        "weight", clamped_weight
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` and ``queue_start``, the total capacity of all preceding queues.

    Targets are computed by water-filling: each is the minimum of the capacity and the weight times a shared
    level. Assuming the wrong set of saturated sources can only underestimate that level, so it is the maximum
    over the candidates obtained by saturating sources in ascending order of capacity per weight.
    """
    capacity = F.when(F.col("weight") > 0, F.col("source_size") * max_epochs).otherwise(
        0
    )
    sort_order = [F.try_divide(capacity, "weight").desc_nulls_last(), "origin"]
    cumulative = with_running_totals(
        sources, sort_order, open_capacity=capacity, open_weight=F.col("weight")
    )
    cumulative, (total_capacity,) = checkpoint_with_metrics(cumulative, F.sum(capacity))
    remaining_budget = F.lit(float(budget)) - (
        F.lit(total_capacity or 0) - F.col("open_capacity")
    )
    level = (
        cumulative.agg(F.max(F.try_divide(remaining_budget, "open_weight"))).first()[0]
        or 0.0
    )
    target = F.least(capacity.cast("double"), F.col("weight") * level).alias("target")
    return cumulative.select(
        "origin",
        "source_size",
        target,
        (F.col("open_capacity") - capacity).alias("queue_start"),
    )


def _build_fair_queue(entries: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    """Schedule one row per entry and epoch, with the cumulative size of the mix in ``end``."""
    epoch = F.explode(F.sequence(F.lit(1), F.lit(max_epochs))).alias("epoch")
    candidates = (
        entries.filter((F.col("size") > 0) & (F.col("target") > 0))
        .select("entry", "key", "size", "target", "queue_start", epoch)
        .withColumn("lot", F.xxhash64(F.lit(seed), "epoch", "key"))
    )
    queued = with_running_totals(
        candidates, ["queue_start", "epoch", "lot", "entry"], queued=F.col("size")
    )
    finish_time = ((F.col("queued") - F.col("queue_start")) / F.col("target")).alias(
        "finish"
    )
    with_finish_time = queued.select("entry", "key", "size", "queued", finish_time)
    return with_running_totals(
        with_finish_time, ["finish", "queued"], end=F.col("size")
    )
